-- Merchants with at least 50 rows, by fraud rate, top fifteen.
WITH m AS (
  SELECT merchant, count(*) AS total_transactions,
         count(*) FILTER (WHERE is_fraud = 1) AS fraud_transactions,
         sum(CAST(round(amt * 100) AS BIGINT)) AS revenue,
         coalesce(sum(CASE WHEN is_fraud = 1 THEN CAST(round(amt * 100) AS BIGINT) ELSE 0 END), 0) AS loss
  FROM silver GROUP BY merchant HAVING count(*) >= 50)
SELECT merchant, total_transactions, fraud_transactions,
       CAST((20000 * fraud_transactions + total_transactions) // (2 * total_transactions) AS DOUBLE) / 100 AS fraud_rate_pct,
       '$' || format('{:,.2f}', CAST(revenue AS DOUBLE) / 100) AS total_revenue,
       '$' || format('{:,.2f}', CAST(loss AS DOUBLE) / 100) AS fraud_loss
FROM m ORDER BY fraud_rate_pct DESC, merchant NULLS LAST LIMIT 15
