-- Deals whose checkout a user began at least a day ago without an order of them a day before or after.
WITH used AS (
  SELECT user_uuid, deal_uuid, event_id, coalesce(order_id, '') <> '' AS ordered,
    coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S'), try_strptime(event_time, '%Y-%m-%dT%H:%M:%SZ')) AS t
  FROM checkout_events
  WHERE coalesce(internal_ip_ind, '') <> '1' AND user_uuid <> '' AND deal_uuid <> ''
    AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z)')
)
SELECT user_uuid, deal_uuid, min(t) AS first_attempt, max(t) AS last_attempt, count(DISTINCT event_id) AS attempts
FROM used a
WHERE NOT ordered AND t <= (SELECT max(t) FROM used) - INTERVAL 24 HOUR
  AND NOT EXISTS (
    SELECT 1 FROM used o
    WHERE o.ordered AND o.user_uuid = a.user_uuid AND o.deal_uuid = a.deal_uuid
      AND o.t BETWEEN a.t - INTERVAL 24 HOUR AND a.t + INTERVAL 24 HOUR
  )
GROUP BY user_uuid, deal_uuid
