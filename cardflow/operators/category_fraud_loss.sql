-- Categories by amount lost on fraud rows, top ten.
WITH c AS (
  SELECT category, sum(CAST(round(amt * 100) AS BIGINT)) AS cents, count(*) AS fraud_count
  FROM silver WHERE is_fraud = 1 GROUP BY category)
SELECT category, CAST(cents AS DOUBLE) / 100 AS fraud_amount, fraud_count,
       CAST((2 * cents + fraud_count) // (2 * fraud_count) AS DOUBLE) / 100 AS avg_fraud_amount
FROM c ORDER BY fraud_amount DESC NULLS LAST, category NULLS LAST LIMIT 10
