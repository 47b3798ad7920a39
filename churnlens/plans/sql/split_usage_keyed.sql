-- Every customer's side from the first 8 hex digits of md5('42|area_code|phone_number').
SELECT area_code, phone_number,
       CASE WHEN CAST(('0x' || substr(md5('42|' || CAST(area_code AS VARCHAR) || '|' || phone_number), 1, 8)) AS UBIGINT)
                 / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT area_code, phone_number FROM phone_usage)
