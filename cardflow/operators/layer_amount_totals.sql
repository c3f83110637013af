-- Total amount per layer.
SELECT 'Bronze' AS layer, CAST(sum(CAST(round(amt * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_amount FROM bronze
UNION ALL SELECT 'Silver', CAST(sum(CAST(round(amt * 100) AS BIGINT)) AS DOUBLE) / 100 FROM silver
