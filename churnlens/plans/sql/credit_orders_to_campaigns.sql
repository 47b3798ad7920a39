-- Each order with its browser's latest campaign touch at or before it.
WITH timed AS (SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%SZ') END AS happened FROM checkout_events WHERE user_browser_id <> ''),
orders AS (SELECT order_id, user_browser_id, min(happened) AS order_time FROM timed WHERE order_id <> '' AND happened IS NOT NULL GROUP BY ALL),
touches AS (SELECT * FROM timed WHERE utm_source <> '' AND happened IS NOT NULL)
SELECT o.order_id, o.user_browser_id, order_time, t.happened AS touch_time, utm_source, utm_medium, utm_campaign
FROM orders o LEFT JOIN touches t ON t.user_browser_id = o.user_browser_id AND t.happened <= order_time
QUALIFY row_number() OVER (PARTITION BY o.order_id, o.user_browser_id ORDER BY t.happened DESC NULLS LAST, utm_source, utm_medium NULLS FIRST, utm_campaign NULLS FIRST) = 1
