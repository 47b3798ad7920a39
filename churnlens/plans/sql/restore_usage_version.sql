-- Change rows of a new version (latest + 1) whose content equals version 1.
WITH latest AS (SELECT max(version) AS l FROM usage_versions),
counted AS (
  SELECT area_code, phone_number, state, account_length, international_plan, voice_mail_plan, number_vmail_messages, total_day_minutes, total_day_calls, total_day_charge, total_eve_minutes, total_eve_calls, total_eve_charge, total_night_minutes, total_night_calls, total_night_charge, total_intl_minutes, total_intl_calls, total_intl_charge, number_customer_service_calls, churned,
         greatest(sum(CASE WHEN version <= (SELECT l FROM latest) THEN CASE change WHEN 'add' THEN 1 WHEN 'remove' THEN -1 ELSE 0 END ELSE 0 END), 0) AS in_l,
         greatest(sum(CASE WHEN version <= 1 THEN CASE change WHEN 'add' THEN 1 WHEN 'remove' THEN -1 ELSE 0 END ELSE 0 END), 0) AS in_n
  FROM usage_changes GROUP BY ALL)
SELECT CAST((SELECT l FROM latest) + 1 AS BIGINT) AS version,
       CASE WHEN in_n > in_l THEN 'add' ELSE 'remove' END AS change, area_code, phone_number, state, account_length, international_plan, voice_mail_plan, number_vmail_messages, total_day_minutes, total_day_calls, total_day_charge, total_eve_minutes, total_eve_calls, total_eve_charge, total_night_minutes, total_night_calls, total_night_charge, total_intl_minutes, total_intl_calls, total_intl_charge, number_customer_service_calls, churned,
       CAST(abs(in_n - in_l) AS BIGINT) AS copies
FROM counted WHERE in_n <> in_l
