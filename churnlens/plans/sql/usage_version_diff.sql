-- Rows whose number of copies differs between versions 0 and 1.
WITH counted AS (
  SELECT area_code, phone_number, state, account_length, international_plan, voice_mail_plan, number_vmail_messages, total_day_minutes, total_day_calls, total_day_charge, total_eve_minutes, total_eve_calls, total_eve_charge, total_night_minutes, total_night_calls, total_night_charge, total_intl_minutes, total_intl_calls, total_intl_charge, number_customer_service_calls, churned,
         greatest(sum(CASE WHEN version <= 0 THEN CASE change WHEN 'add' THEN 1 WHEN 'remove' THEN -1 ELSE 0 END ELSE 0 END), 0) AS in_a,
         greatest(sum(CASE WHEN version <= 1 THEN CASE change WHEN 'add' THEN 1 WHEN 'remove' THEN -1 ELSE 0 END ELSE 0 END), 0) AS in_b
  FROM usage_changes WHERE version <= 1 GROUP BY ALL)
SELECT area_code, phone_number, state, account_length, international_plan, voice_mail_plan, number_vmail_messages, total_day_minutes, total_day_calls, total_day_charge, total_eve_minutes, total_eve_calls, total_eve_charge, total_night_minutes, total_night_calls, total_night_charge, total_intl_minutes, total_intl_calls, total_intl_charge, number_customer_service_calls, churned, CASE WHEN in_b > in_a THEN 'add' ELSE 'remove' END AS change, CAST(abs(in_b - in_a) AS BIGINT) AS copies
FROM counted WHERE in_b <> in_a
