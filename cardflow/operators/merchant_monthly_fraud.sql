-- Rows, fraud count, fraud amount and fraud rate per merchant and month.
SELECT merchant,
       CASE WHEN transaction_year IS NOT NULL
            THEN CAST(transaction_year AS VARCHAR) || '-' || lpad(CAST(transaction_month AS VARCHAR), 2, '0') END AS month_year,
       count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       CAST(coalesce(sum(CASE WHEN is_fraud = 1 THEN CAST(round(amt * 100) AS BIGINT) ELSE 0 END), 0) AS DOUBLE) / 100 AS fraud_amount,
       CAST((20000 * count(*) FILTER (WHERE is_fraud = 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS fraud_rate_pct
FROM silver GROUP BY merchant, transaction_year, transaction_month
ORDER BY merchant NULLS LAST, transaction_year NULLS FIRST, transaction_month NULLS FIRST
