-- Every distinct user agent with its rows and bot flag.
SELECT user_agent, CAST(count(*) AS BIGINT) AS events, CAST(max(CASE WHEN user_agent LIKE '%bot%' OR user_agent LIKE '%crawl%' OR user_agent LIKE '%spider%' OR user_agent LIKE '%spyder%' OR user_agent LIKE '%adsbot%' OR user_agent LIKE '%bingbot%' OR user_agent LIKE '%googlebot%' OR user_agent LIKE '%slurpr%' OR user_agent LIKE '%netsparker%' OR user_agent LIKE '%ia_archiver%' OR user_agent LIKE '%wget%' OR user_agent LIKE '%curl%' THEN 1 ELSE 0 END) AS INTEGER) AS bot_flag
FROM checkout_events GROUP BY user_agent
