-- Every distinct permalink pair with its rows and resolved permalink.
SELECT deal_permalink_ig, deal_permalink, CAST(count(*) AS BIGINT) AS events, max(CASE WHEN deal_permalink_ig <> '' THEN deal_permalink_ig ELSE deal_permalink END) AS resolved
FROM checkout_events GROUP BY 1, 2
