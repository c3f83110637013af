-- Row counts of every stored layer table of one pipeline run.
SELECT 'bronze' AS layer, 'transactions' AS table_name, count(*) AS row_count FROM bronze
UNION ALL SELECT 'silver', 'transactions', count(*) FROM silver
UNION ALL SELECT 'gold', 'monthly_summary', count(*) FROM (SELECT DISTINCT transaction_year, transaction_month FROM silver)
UNION ALL SELECT 'gold', 'customer_summary', count(*) FROM (SELECT DISTINCT cc_num, first, last, gender, state FROM silver)
UNION ALL SELECT 'gold', 'merchant_summary', count(*) FROM (SELECT DISTINCT merchant, category FROM silver)
UNION ALL SELECT 'gold', 'fraud_summary', count(*) FROM (SELECT DISTINCT category, state FROM silver)
UNION ALL SELECT 'recon', 'reconciliation_results', 7
