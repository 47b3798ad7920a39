-- The Kolmogorov-Smirnov distance of every feature between version 1 and the latest version.
WITH latest AS (SELECT max(version) AS n FROM usage_versions),
counted AS (
  SELECT * EXCLUDE (version, change),
         greatest(sum(CASE change WHEN 'add' THEN 1 WHEN 'remove' THEN -1 ELSE 0 END) FILTER (WHERE version <= 1), 0) AS a,
         greatest(sum(CASE change WHEN 'add' THEN 1 WHEN 'remove' THEN -1 ELSE 0 END) FILTER (WHERE version <= (SELECT n FROM latest)), 0) AS b
  FROM usage_changes GROUP BY ALL),
features AS (SELECT a, b, CAST(account_length AS DOUBLE) AS account_length, CAST(total_day_minutes AS DOUBLE) AS total_day_minutes, CAST(total_day_calls AS DOUBLE) AS total_day_calls, CAST(total_eve_calls AS DOUBLE) AS total_eve_calls, CAST(total_eve_minutes AS DOUBLE) AS total_eve_minutes, CAST(total_night_calls AS DOUBLE) AS total_night_calls, CAST(total_intl_calls AS DOUBLE) AS total_intl_calls, CAST(total_intl_minutes AS DOUBLE) AS total_intl_minutes, CAST(number_customer_service_calls AS DOUBLE) AS number_customer_service_calls, CAST(total_day_charge AS DOUBLE) AS total_day_charge, CAST(total_eve_charge AS DOUBLE) AS total_eve_charge, CAST(total_night_charge AS DOUBLE) AS total_night_charge, CAST(total_intl_charge AS DOUBLE) AS total_intl_charge FROM counted),
long_rows AS (SELECT * FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (account_length, total_day_minutes, total_day_calls, total_eve_calls, total_eve_minutes, total_night_calls, total_intl_calls, total_intl_minutes, number_customer_service_calls, total_day_charge, total_eve_charge, total_night_charge, total_intl_charge))),
per_value AS (SELECT feature, CASE WHEN NOT isnan(value) THEN value END AS value, coalesce(sum(a), 0) AS a, coalesce(sum(b), 0) AS b FROM long_rows GROUP BY ALL),
totals AS (SELECT feature, coalesce(sum(a) FILTER (WHERE value IS NOT NULL), 0) AS a_rows, coalesce(sum(b) FILTER (WHERE value IS NOT NULL), 0) AS b_rows,
                  coalesce(sum(a) FILTER (WHERE value IS NULL), 0) AS a_missing, coalesce(sum(b) FILTER (WHERE value IS NULL), 0) AS b_missing FROM per_value GROUP BY feature),
running AS (SELECT feature, sum(a) OVER w AS a_to, sum(b) OVER w AS b_to FROM per_value WHERE value IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY value))
SELECT feature, CAST(a_rows AS BIGINT) AS trained_rows, CAST(b_rows AS BIGINT) AS current_rows, CAST(a_missing AS BIGINT) AS trained_missing, CAST(b_missing AS BIGINT) AS current_missing,
       max(abs(a_to / nullif(a_rows, 0) - b_to / nullif(b_rows, 0))) AS drift
FROM totals LEFT JOIN running USING (feature) GROUP BY ALL
