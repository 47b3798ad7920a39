-- Per landing hour: internal, external and unknown rows.
SELECT event_date, event_hour, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE internal_ip_ind = '1') AS BIGINT) AS internal_rows,
       CAST(count(*) FILTER (WHERE internal_ip_ind = '0') AS BIGINT) AS external_rows,
       CAST(count(*) FILTER (WHERE internal_ip_ind IS NULL OR internal_ip_ind NOT IN ('0', '1')) AS BIGINT) AS unknown_rows
FROM checkout_events GROUP BY 1, 2
