-- Null counts of the key, amount and time columns.
SELECT 'trans_num' AS column_name, count(*) FILTER (WHERE trans_num IS NULL) AS null_count FROM silver
UNION ALL SELECT 'amt', count(*) FILTER (WHERE amt IS NULL) FROM silver
UNION ALL SELECT 'trans_date_trans_time', count(*) FILTER (WHERE trans_date_trans_time IS NULL) FROM silver
