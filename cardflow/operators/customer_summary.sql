-- Per card holder gold totals.
SELECT cc_num, first, last, gender, state,
       count(*) AS total_transactions,
       CAST(sum(CAST(round(amt * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_spent,
       CAST((2 * sum(CAST(round(amt * 100) AS BIGINT)) + count(amt)) // nullif(2 * count(amt), 0) AS DOUBLE) / 100 AS avg_spent,
       CAST(sum(is_fraud) AS BIGINT) AS fraud_transaction_count
FROM silver GROUP BY cc_num, first, last, gender, state
