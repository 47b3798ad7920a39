-- The Kaplan-Meier estimate over customers' months.
WITH customers AS (SELECT area_code, phone_number, max(account_length) FILTER (WHERE NOT isnan(account_length)) AS months, bool_or(churned = 1) AS has_left
                   FROM phone_usage GROUP BY ALL),
steps AS (SELECT months, count(*) AS n, count(*) FILTER (WHERE has_left) AS left_customers FROM customers WHERE months IS NOT NULL GROUP BY months),
risks AS (SELECT a.months, a.left_customers, CAST(sum(b.n) AS BIGINT) AS at_risk FROM steps a JOIN steps b ON b.months >= a.months GROUP BY ALL)
SELECT a.months, a.at_risk, a.left_customers, product(1 - b.left_customers / b.at_risk) AS survival
FROM risks a JOIN risks b ON b.months <= a.months GROUP BY ALL
