-- Row counts of the four gold tables.
SELECT 'monthly_summary' AS table_name, count(*) AS row_count
  FROM (SELECT DISTINCT transaction_year, transaction_month FROM silver)
UNION ALL SELECT 'customer_summary', count(*) FROM (SELECT DISTINCT cc_num, first, last, gender, state FROM silver)
UNION ALL SELECT 'merchant_summary', count(*) FROM (SELECT DISTINCT merchant, category FROM silver)
UNION ALL SELECT 'fraud_summary', count(*) FROM (SELECT DISTINCT category, state FROM silver)
