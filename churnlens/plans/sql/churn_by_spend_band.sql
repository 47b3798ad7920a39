-- Churned customers per $10 spend band, charges added as decimals.
WITH spend AS (
  SELECT area_code, phone_number,
         sum(CAST(total_day_charge AS DECIMAL(18,6)) + CAST(total_eve_charge AS DECIMAL(18,6))
             + CAST(total_night_charge AS DECIMAL(18,6))) AS t
  FROM phone_usage WHERE churned = 1 GROUP BY area_code, phone_number)
SELECT CASE WHEN t >= 100 THEN '100+'
            WHEN t >= 0 AND t <= 9.99 THEN '0 - 9.99' WHEN t >= 10 AND t <= 19.99 THEN '10 - 19.99'
            WHEN t >= 20 AND t <= 29.99 THEN '20 - 29.99' WHEN t >= 30 AND t <= 39.99 THEN '30 - 39.99'
            WHEN t >= 40 AND t <= 49.99 THEN '40 - 49.99' WHEN t >= 50 AND t <= 59.99 THEN '50 - 59.99'
            WHEN t >= 60 AND t <= 69.99 THEN '60 - 69.99' WHEN t >= 70 AND t <= 79.99 THEN '70 - 79.99'
            WHEN t >= 80 AND t <= 89.99 THEN '80 - 89.99' WHEN t >= 90 AND t <= 99.99 THEN '90 - 99.99'
            ELSE '0' END AS spend_amount,
       CAST(count(*) AS BIGINT) AS churn_count
FROM spend GROUP BY 1 ORDER BY 1
