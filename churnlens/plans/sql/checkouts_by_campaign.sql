-- Rows and distinct events per (utm_source, utm_medium, utm_campaign).
SELECT utm_source, utm_medium, utm_campaign, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT event_id) AS BIGINT) AS events
FROM checkout_events GROUP BY 1, 2, 3
