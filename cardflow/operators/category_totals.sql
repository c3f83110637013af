-- Per category count and amount, largest amount first.
SELECT category, count(*) AS total_transactions,
       CAST(sum(CAST(round(amt * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_amount
FROM silver GROUP BY category
ORDER BY total_amount DESC NULLS LAST, category ASC NULLS LAST
