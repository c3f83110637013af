-- The ten category and state segments with the most fraud.
WITH f AS (
  SELECT category, state, CAST(sum(is_fraud) AS BIGINT) AS fraud_count, count(*) AS n
  FROM silver GROUP BY category, state)
SELECT category, state, fraud_count,
       CAST((20000 * fraud_count + n) // (2 * n) AS DOUBLE) / 100 AS fraud_percentage
FROM f ORDER BY fraud_count DESC NULLS LAST, category NULLS LAST, state NULLS LAST LIMIT 10
