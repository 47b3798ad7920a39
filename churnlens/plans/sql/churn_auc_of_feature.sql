-- Exact ROC AUC of number_customer_service_calls as churn score, ties counting half.
WITH s AS (SELECT number_customer_service_calls AS score,
                  count(*) FILTER (WHERE churned = 1) AS pos, count(*) FILTER (WHERE churned = 0) AS neg
           FROM phone_usage
           WHERE number_customer_service_calls IS NOT NULL AND NOT isnan(number_customer_service_calls)
             AND churned IN (0, 1)
           GROUP BY 1),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM s)
SELECT CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives
FROM r
