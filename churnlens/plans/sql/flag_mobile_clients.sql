-- Every distinct (operating system, browser) pair with its rows and mobile flag.
SELECT user_agent_os, browser, CAST(count(*) AS BIGINT) AS events, CAST(max(CASE WHEN user_agent_os IN ('android', 'ios', 'ipad', 'iphone/ipod', 'windows phone') OR user_agent_os LIKE 'blackberry%' OR browser = 'amazon silk' OR browser LIKE '%mobile%' THEN 1 ELSE 0 END) AS INTEGER) AS mobile_flag
FROM checkout_events GROUP BY 1, 2
