-- Customers with both churned and stayed rows.
SELECT area_code, phone_number,
       CAST(count(*) FILTER (WHERE churned = 1) AS BIGINT) AS churned_rows,
       CAST(count(*) FILTER (WHERE churned = 0) AS BIGINT) AS stayed_rows
FROM phone_usage GROUP BY area_code, phone_number
HAVING count(*) FILTER (WHERE churned = 1) > 0 AND count(*) FILTER (WHERE churned = 0) > 0
