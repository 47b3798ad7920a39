-- The 10 referrer domains with the most distinct human checkout events.
WITH d AS (SELECT referrer_domain, count(DISTINCT event_id) AS events
           FROM checkout_events WHERE (CASE WHEN user_agent LIKE '%bot%' OR user_agent LIKE '%crawl%' OR user_agent LIKE '%spider%' OR user_agent LIKE '%spyder%' OR user_agent LIKE '%adsbot%' OR user_agent LIKE '%bingbot%' OR user_agent LIKE '%googlebot%' OR user_agent LIKE '%slurpr%' OR user_agent LIKE '%netsparker%' OR user_agent LIKE '%ia_archiver%' OR user_agent LIKE '%wget%' OR user_agent LIKE '%curl%' THEN 1 ELSE 0 END) = 0 AND referrer_domain <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, referrer_domain) AS INTEGER) AS rank, referrer_domain,
       CAST(events AS BIGINT) AS events
FROM d ORDER BY events DESC, referrer_domain LIMIT 10
