-- Visits of each browser, parted by pauses of more than 30 minutes.
WITH timed AS (SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%SZ') END AS happened FROM checkout_events WHERE user_browser_id <> ''),
paused AS (SELECT *, happened - lag(happened) OVER (PARTITION BY user_browser_id ORDER BY happened) AS pause FROM timed WHERE happened IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (WHERE pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_browser_id ORDER BY happened) AS visit FROM paused)
SELECT user_browser_id, min(happened) AS visit_start, max(happened) AS visit_end, count(DISTINCT event_id) AS events, count(DISTINCT nullif(order_id, '')) AS orders
FROM numbered GROUP BY user_browser_id, visit
