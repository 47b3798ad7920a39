-- Every usage row after all correction batches: the values of the highest matching batch.
WITH src AS (SELECT DISTINCT * FROM usage_updates WHERE area_code IS NOT NULL AND phone_number IS NOT NULL),
last_batch AS (SELECT area_code, phone_number, max(batch_id) AS b FROM src GROUP BY area_code, phone_number),
u AS (SELECT s.* FROM src s JOIN last_batch l
        ON s.area_code = l.area_code AND s.phone_number = l.phone_number AND s.batch_id = l.b)
SELECT t.area_code, t.phone_number, t.state, t.account_length, t.international_plan, t.voice_mail_plan, t.number_vmail_messages, CASE WHEN u.batch_id IS NOT NULL THEN u.total_day_minutes ELSE t.total_day_minutes END AS total_day_minutes, t.total_day_calls, t.total_day_charge, CASE WHEN u.batch_id IS NOT NULL THEN u.total_eve_minutes ELSE t.total_eve_minutes END AS total_eve_minutes, t.total_eve_calls, t.total_eve_charge, t.total_night_minutes, t.total_night_calls, t.total_night_charge, t.total_intl_minutes, CASE WHEN u.batch_id IS NOT NULL THEN u.total_intl_calls ELSE t.total_intl_calls END AS total_intl_calls, t.total_intl_charge, t.number_customer_service_calls, t.churned
FROM phone_usage t LEFT JOIN u ON t.area_code = u.area_code AND t.phone_number = u.phone_number
