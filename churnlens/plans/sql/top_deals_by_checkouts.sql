-- The 10 deals with the most distinct human checkout events.
WITH d AS (SELECT CASE WHEN deal_permalink_ig <> '' THEN deal_permalink_ig ELSE deal_permalink END AS deal_permalink, count(DISTINCT event_id) AS checkouts
           FROM checkout_events WHERE (CASE WHEN user_agent LIKE '%bot%' OR user_agent LIKE '%crawl%' OR user_agent LIKE '%spider%' OR user_agent LIKE '%spyder%' OR user_agent LIKE '%adsbot%' OR user_agent LIKE '%bingbot%' OR user_agent LIKE '%googlebot%' OR user_agent LIKE '%slurpr%' OR user_agent LIKE '%netsparker%' OR user_agent LIKE '%ia_archiver%' OR user_agent LIKE '%wget%' OR user_agent LIKE '%curl%' THEN 1 ELSE 0 END) = 0 AND (CASE WHEN deal_permalink_ig <> '' THEN deal_permalink_ig ELSE deal_permalink END) <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY checkouts DESC, deal_permalink) AS INTEGER) AS rank, deal_permalink,
       CAST(checkouts AS BIGINT) AS checkouts
FROM d ORDER BY checkouts DESC, deal_permalink LIMIT 10
