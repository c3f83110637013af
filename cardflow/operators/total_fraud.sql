-- Fraud-labelled cleaned transactions.
SELECT CAST(sum(is_fraud) AS BIGINT) AS total_fraud_transactions FROM silver
