WITH ordered AS (
    SELECT DISTINCT user_uuid, deal_uuid
    FROM checkout_events
    WHERE user_uuid <> '' AND deal_uuid <> '' AND order_id <> '' AND coalesce(internal_ip_ind, '') <> '1'
),
pairs AS (
    SELECT a.deal_uuid, b.deal_uuid AS other_deal_uuid, count(*) AS customers
    FROM ordered a JOIN ordered b ON a.user_uuid = b.user_uuid AND a.deal_uuid <> b.deal_uuid
    GROUP BY a.deal_uuid, b.deal_uuid
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY deal_uuid ORDER BY customers DESC, other_deal_uuid) AS place
    FROM pairs
)
SELECT deal_uuid, CAST(place AS INTEGER) AS rank, other_deal_uuid, customers
FROM ranked
WHERE place <= 5
