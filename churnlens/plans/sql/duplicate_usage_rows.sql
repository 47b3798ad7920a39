-- Rows identical in all 21 columns that occur more than once.
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM phone_usage GROUP BY ALL HAVING count(*) > 1
