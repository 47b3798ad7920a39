-- The rows that landed in the earliest landing hour.
SELECT * FROM checkout_events
WHERE (event_date, event_hour) = (SELECT (event_date, event_hour) FROM checkout_events ORDER BY event_date, event_hour LIMIT 1)
