-- Rows per layer.
SELECT 'Bronze' AS layer, count(*) AS row_count FROM bronze
UNION ALL SELECT 'Silver', count(*) FROM silver
