-- A created table holding the managed usage table at version 1.
WITH counted AS (
  SELECT area_code, phone_number, state, account_length, international_plan, voice_mail_plan, number_vmail_messages, total_day_minutes, total_day_calls, total_day_charge, total_eve_minutes, total_eve_calls, total_eve_charge, total_night_minutes, total_night_calls, total_night_charge, total_intl_minutes, total_intl_calls, total_intl_charge, number_customer_service_calls, churned,
         sum(CASE change WHEN 'add' THEN 1 WHEN 'remove' THEN -1 ELSE 0 END) AS copies
  FROM usage_changes WHERE version <= 1 GROUP BY ALL)
SELECT area_code, phone_number, state, account_length, international_plan, voice_mail_plan, number_vmail_messages, total_day_minutes, total_day_calls, total_day_charge, total_eve_minutes, total_eve_calls, total_eve_charge, total_night_minutes, total_night_calls, total_night_charge, total_intl_minutes, total_intl_calls, total_intl_charge, number_customer_service_calls, churned FROM (SELECT *, unnest(range(CAST(copies AS BIGINT))) AS i FROM counted WHERE copies > 0)
