-- Per user: rows, distinct events and distinct non-empty sessions.
SELECT user_uuid, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT event_id) AS BIGINT) AS events,
       CAST(count(DISTINCT CASE WHEN session_id <> '' THEN session_id END) AS BIGINT) AS sessions
FROM checkout_events GROUP BY user_uuid
