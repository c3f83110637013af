-- Latest load time per layer.
SELECT 'Bronze' AS layer, max(ingestion_timestamp) AS last_updated FROM bronze
UNION ALL SELECT 'Silver', max(ingestion_timestamp) FROM silver
