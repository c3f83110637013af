-- Per merchant and category gold totals.
SELECT merchant, category,
       count(*) AS total_transactions,
       CAST(sum(CAST(round(amt * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_revenue,
       CAST((2 * sum(CAST(round(amt * 100) AS BIGINT)) + count(amt)) // nullif(2 * count(amt), 0) AS DOUBLE) / 100 AS avg_transaction,
       CAST(sum(is_fraud) AS BIGINT) AS fraud_transactions
FROM silver GROUP BY merchant, category
