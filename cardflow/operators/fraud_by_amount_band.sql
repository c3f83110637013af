-- Rows, fraud count and fraud rate per amount band, smallest band first.
WITH banded AS (
  SELECT CASE WHEN amt < 50 THEN '$0-$50' WHEN amt < 100 THEN '$50-$100' WHEN amt < 200 THEN '$100-$200'
              WHEN amt < 500 THEN '$200-$500' WHEN amt < 1000 THEN '$500-$1K' ELSE 'Over $1K' END AS transaction_range,
         amt, is_fraud
  FROM silver)
SELECT transaction_range, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       CAST((20000 * count(*) FILTER (WHERE is_fraud = 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS fraud_rate_pct
FROM banded GROUP BY transaction_range ORDER BY min(amt) NULLS LAST
