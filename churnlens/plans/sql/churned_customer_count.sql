-- Headline counts of the usage table.
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT area_code, phone_number FROM phone_usage)) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE churned = 1) AS BIGINT) AS churned_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT area_code, phone_number FROM phone_usage WHERE churned = 1)) AS BIGINT)
         AS churned_customers
FROM phone_usage
