-- Monthly gold totals beside cleaned-layer totals.
WITH monthly AS (
  SELECT count(*) AS n, sum(CAST(round(amt * 100) AS BIGINT)) AS cents FROM silver
  GROUP BY transaction_year, transaction_month)
SELECT CAST(sum(n) AS BIGINT) AS gold_total_transactions, CAST(sum(cents) AS DOUBLE) / 100 AS gold_total_amount,
       (SELECT count(*) FROM silver) AS silver_total_transactions,
       (SELECT CAST(sum(CAST(round(amt * 100) AS BIGINT)) AS DOUBLE) / 100 FROM silver) AS silver_total_amount
FROM monthly
