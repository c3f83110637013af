-- Fraud-label totals per layer.
SELECT 'Bronze' AS layer, CAST(sum(is_fraud) AS BIGINT) AS fraud_count FROM bronze
UNION ALL SELECT 'Silver', CAST(sum(is_fraud) AS BIGINT) FROM silver
