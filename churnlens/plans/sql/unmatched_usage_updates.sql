-- Correction keys that match no usage row, NULL keys included.
WITH tk AS (SELECT DISTINCT area_code, phone_number FROM phone_usage)
SELECT u.area_code, u.phone_number, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT u.batch_id) AS BIGINT) AS batches
FROM usage_updates u LEFT JOIN tk ON u.area_code = tk.area_code AND u.phone_number = tk.phone_number
WHERE tk.area_code IS NULL GROUP BY u.area_code, u.phone_number
