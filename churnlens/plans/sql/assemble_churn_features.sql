-- The 13 model features of each complete usage row, in vector order.
SELECT area_code, phone_number, churned,
       [account_length, total_day_minutes, total_day_calls, total_eve_calls, total_eve_minutes, total_night_calls,
        total_intl_calls, total_intl_minutes, number_customer_service_calls, total_day_charge, total_eve_charge,
        total_night_charge, total_intl_charge] AS features
FROM phone_usage
WHERE list_bool_and(list_transform([account_length, total_day_minutes, total_day_calls, total_eve_calls, total_eve_minutes,
        total_night_calls, total_intl_calls, total_intl_minutes, number_customer_service_calls, total_day_charge,
        total_eve_charge, total_night_charge, total_intl_charge], lambda x: x IS NOT NULL AND NOT isnan(x)))
