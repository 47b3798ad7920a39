-- Churn label values by falling frequency, ties by the value's text.
WITH c AS (SELECT churned, count(*) AS rows FROM phone_usage WHERE churned IS NOT NULL GROUP BY churned)
SELECT churned, CAST(rows AS BIGINT) AS rows,
       CAST(row_number() OVER (ORDER BY rows DESC, CAST(churned AS VARCHAR)) - 1 AS DOUBLE) AS label
FROM c
