-- Rows that landed in a later hour than their event time, with the whole hours late.
WITH e AS (SELECT event_id, event_time, event_date, event_hour, date_trunc('hour', CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%SZ') END) AS h, try_strptime(event_date || ' ' || event_hour, '%Y-%m-%d %H') AS landed
           FROM checkout_events)
SELECT event_id, event_time, event_date, event_hour, CAST(date_diff('hour', h, landed) AS INTEGER) AS lateness_hours
FROM e WHERE h < landed
