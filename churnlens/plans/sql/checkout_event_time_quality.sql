-- Per landing hour: rows, missing, unparseable, ISO-form and late event times.
WITH e AS (SELECT event_date, event_hour, event_time, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%SZ') END AS ts, try_strptime(event_date || ' ' || event_hour, '%Y-%m-%d %H') AS landed FROM checkout_events)
SELECT event_date, event_hour, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE event_time IS NULL) AS BIGINT) AS null_time,
       CAST(count(*) FILTER (WHERE event_time IS NOT NULL AND ts IS NULL) AS BIGINT) AS bad_time,
       CAST(count(*) FILTER (WHERE ts IS NOT NULL AND event_time LIKE '%T%Z') AS BIGINT) AS iso_time,
       CAST(count(*) FILTER (WHERE date_trunc('hour', ts) < landed) AS BIGINT) AS late_rows
FROM e GROUP BY 1, 2
