-- Per customer: exact total of day, evening and night charges, rows and churned rows.
SELECT area_code, phone_number,
       CAST(sum(CAST(total_day_charge AS DECIMAL(18,6)) + CAST(total_eve_charge AS DECIMAL(18,6))
                + CAST(total_night_charge AS DECIMAL(18,6))) AS DOUBLE) AS total_charges,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE churned = 1) AS BIGINT) AS churned_rows
FROM phone_usage GROUP BY area_code, phone_number
