-- The churned-customer spend-band report at every listed version.
WITH counted AS (
  SELECT v.version AS at_version, c.area_code, c.phone_number, c.total_day_charge, c.total_eve_charge,
         c.total_night_charge, c.state, c.account_length, c.international_plan, c.voice_mail_plan,
         c.number_vmail_messages, c.total_day_minutes, c.total_day_calls, c.total_eve_minutes, c.total_eve_calls,
         c.total_night_minutes, c.total_night_calls, c.total_intl_minutes, c.total_intl_calls, c.total_intl_charge,
         c.number_customer_service_calls, c.churned,
         sum(CASE c.change WHEN 'add' THEN 1 WHEN 'remove' THEN -1 ELSE 0 END) AS copies
  FROM usage_versions v JOIN usage_changes c ON c.version <= v.version
  GROUP BY ALL),
spend AS (
  SELECT at_version, area_code, phone_number,
         sum(copies * (CAST(total_day_charge AS DECIMAL(18,6)) + CAST(total_eve_charge AS DECIMAL(18,6))
             + CAST(total_night_charge AS DECIMAL(18,6)))) AS t
  FROM counted WHERE copies > 0 AND churned = 1 GROUP BY at_version, area_code, phone_number)
SELECT CAST(at_version AS BIGINT) AS version,
       CASE WHEN t >= 100 THEN '100+'
            WHEN t >= 0 AND t <= 9.99 THEN '0 - 9.99' WHEN t >= 10 AND t <= 19.99 THEN '10 - 19.99'
            WHEN t >= 20 AND t <= 29.99 THEN '20 - 29.99' WHEN t >= 30 AND t <= 39.99 THEN '30 - 39.99'
            WHEN t >= 40 AND t <= 49.99 THEN '40 - 49.99' WHEN t >= 50 AND t <= 59.99 THEN '50 - 59.99'
            WHEN t >= 60 AND t <= 69.99 THEN '60 - 69.99' WHEN t >= 70 AND t <= 79.99 THEN '70 - 79.99'
            WHEN t >= 80 AND t <= 89.99 THEN '80 - 89.99' WHEN t >= 90 AND t <= 99.99 THEN '90 - 99.99'
            ELSE '0' END AS spend_band,
       CAST(count(*) AS BIGINT) AS churn_count
FROM spend GROUP BY 1, 2 ORDER BY 1, 2
