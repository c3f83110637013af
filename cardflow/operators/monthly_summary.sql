-- Monthly gold totals over the cleaned layer.
SELECT transaction_year, transaction_month,
       count(*) AS total_transactions,
       CAST(sum(CAST(round(amt * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_amount,
       CAST((2 * sum(CAST(round(amt * 100) AS BIGINT)) + count(amt)) // nullif(2 * count(amt), 0) AS DOUBLE) / 100 AS avg_transaction_amount,
       CAST(sum(is_fraud) AS BIGINT) AS fraud_transactions
FROM silver GROUP BY transaction_year, transaction_month
