-- The 10 users with the most rows and their share of all rows.
WITH u AS (SELECT user_uuid, count(*) AS rows FROM checkout_events WHERE user_uuid <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_uuid) AS INTEGER) AS rank, user_uuid, CAST(rows AS BIGINT) AS rows,
       rows / (SELECT count(*) FROM checkout_events) AS share
FROM u ORDER BY rows DESC, user_uuid LIMIT 10
