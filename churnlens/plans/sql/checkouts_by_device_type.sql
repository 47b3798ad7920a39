-- Rows and mobile rows per (user_platform, user_device_type).
SELECT user_platform, user_device_type, CAST(count(*) AS BIGINT) AS rows, CAST(sum(CASE WHEN user_agent_os IN ('android', 'ios', 'ipad', 'iphone/ipod', 'windows phone') OR user_agent_os LIKE 'blackberry%' OR browser = 'amazon silk' OR browser LIKE '%mobile%' THEN 1 ELSE 0 END) AS BIGINT) AS mobile_rows
FROM checkout_events GROUP BY 1, 2
