-- Rows, churned rows and churned share per number of customer-service calls.
SELECT number_customer_service_calls, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE churned = 1) AS BIGINT) AS churned_rows,
       count(*) FILTER (WHERE churned = 1) / count(*) AS churn_rate
FROM phone_usage GROUP BY 1 ORDER BY 1
