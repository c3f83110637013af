-- Per category and state fraud totals.
SELECT category, state,
       count(*) AS total_transactions,
       CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
       CAST((20000 * sum(is_fraud) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS fraud_percentage,
       CAST(sum(CAST(round(amt * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_transaction_amount
FROM silver GROUP BY category, state
