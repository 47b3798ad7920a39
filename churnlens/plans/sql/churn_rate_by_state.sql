-- Rows, churned rows and churned share per state, trimmed and upper-cased.
SELECT upper(trim(state)) AS state, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE churned = 1) AS BIGINT) AS churned_rows,
       count(*) FILTER (WHERE churned = 1) / count(*) AS churn_rate
FROM phone_usage GROUP BY 1
