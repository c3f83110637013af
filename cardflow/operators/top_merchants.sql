-- The ten merchant and category rows with the highest revenue.
WITH m AS (
  SELECT merchant, category, CAST(sum(CAST(round(amt * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_revenue
  FROM silver GROUP BY merchant, category)
SELECT merchant, category, total_revenue FROM m
ORDER BY total_revenue DESC NULLS LAST, merchant NULLS LAST, category NULLS LAST LIMIT 10
