-- Rows and bot rows per hour of event time.
WITH e AS (SELECT date_trunc('hour', CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%SZ') END) AS window_start, CASE WHEN user_agent LIKE '%bot%' OR user_agent LIKE '%crawl%' OR user_agent LIKE '%spider%' OR user_agent LIKE '%spyder%' OR user_agent LIKE '%adsbot%' OR user_agent LIKE '%bingbot%' OR user_agent LIKE '%googlebot%' OR user_agent LIKE '%slurpr%' OR user_agent LIKE '%netsparker%' OR user_agent LIKE '%ia_archiver%' OR user_agent LIKE '%wget%' OR user_agent LIKE '%curl%' THEN 1 ELSE 0 END AS bot FROM checkout_events)
SELECT window_start, CAST(count(*) AS BIGINT) AS rows, CAST(sum(bot) AS BIGINT) AS bot_rows
FROM e WHERE window_start IS NOT NULL GROUP BY 1
