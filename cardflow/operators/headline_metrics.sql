-- The one-row results table.
WITH monthly AS (
  SELECT transaction_year, transaction_month, sum(CAST(round(amt * 100) AS BIGINT)) AS cents
  FROM silver WHERE transaction_year IS NOT NULL GROUP BY ALL),
peak AS (
  SELECT CAST(transaction_year AS VARCHAR) || '-' || lpad(CAST(transaction_month AS VARCHAR), 2, '0') AS peak_month,
         CAST(cents AS DOUBLE) / 100 AS peak_month_amount
  FROM monthly ORDER BY cents DESC NULLS LAST, transaction_year, transaction_month LIMIT 1),
merchants AS (
  SELECT merchant, category, sum(CAST(round(amt * 100) AS BIGINT)) AS cents FROM silver GROUP BY ALL),
top AS (
  SELECT merchant AS top_merchant, CAST(cents AS DOUBLE) / 100 AS top_merchant_revenue
  FROM merchants ORDER BY cents DESC NULLS LAST, merchant NULLS LAST, category NULLS LAST LIMIT 1),
base AS (
  SELECT count(*) AS total_records, CAST(sum(is_fraud) AS BIGINT) AS fraud_transactions,
         CAST((20000 * coalesce(sum(is_fraud), 0) + count(*)) // nullif(2 * count(*), 0) AS DOUBLE) / 100 AS fraud_pct,
         CAST(sum(CAST(round(amt * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_amount,
         count(DISTINCT cc_num) AS unique_customers, count(DISTINCT merchant) AS unique_merchants,
         strftime(min(transaction_timestamp), '%Y-%m') AS first_month,
         strftime(max(transaction_timestamp), '%Y-%m') AS last_month
  FROM silver)
SELECT base.*, peak.*, top.* FROM base LEFT JOIN peak ON true LEFT JOIN top ON true
