-- Monthly count and amount, oldest first.
SELECT transaction_year, transaction_month, count(*) AS total_transactions,
       CAST(sum(CAST(round(amt * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_amount
FROM silver GROUP BY transaction_year, transaction_month
ORDER BY transaction_year NULLS FIRST, transaction_month NULLS FIRST
