-- Fraud amount and count per month, oldest first.
SELECT CASE WHEN transaction_year IS NOT NULL
            THEN CAST(transaction_year AS VARCHAR) || '-' || lpad(CAST(transaction_month AS VARCHAR), 2, '0') END AS month_year,
       CAST(coalesce(sum(CASE WHEN is_fraud = 1 THEN CAST(round(amt * 100) AS BIGINT) ELSE 0 END), 0) AS DOUBLE) / 100 AS fraud_amount,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
FROM silver GROUP BY transaction_year, transaction_month
ORDER BY transaction_year NULLS FIRST, transaction_month NULLS FIRST
