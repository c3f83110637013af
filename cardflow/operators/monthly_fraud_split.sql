-- Fraud and legitimate counts per month, oldest first.
SELECT CASE WHEN transaction_year IS NOT NULL
            THEN CAST(transaction_year AS VARCHAR) || '-' || lpad(CAST(transaction_month AS VARCHAR), 2, '0') END AS month_year,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_transactions,
       count(*) FILTER (WHERE is_fraud = 0) AS legitimate_transactions
FROM silver GROUP BY transaction_year, transaction_month
ORDER BY transaction_year NULLS FIRST, transaction_month NULLS FIRST
