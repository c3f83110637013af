-- Categories with at least 100 rows, by fraud rate, top ten.
WITH c AS (
  SELECT category, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count, count(*) AS total_transactions
  FROM silver GROUP BY category HAVING count(*) >= 100)
SELECT category, fraud_count, total_transactions,
       CAST((20000 * fraud_count + total_transactions) // (2 * total_transactions) AS DOUBLE) / 100 AS fraud_rate_pct
FROM c ORDER BY fraud_rate_pct DESC, category NULLS LAST LIMIT 10
