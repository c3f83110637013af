-- Null count of every cleaned column.
SELECT count(*) FILTER (WHERE trans_num IS NULL) AS trans_num,
       count(*) FILTER (WHERE trans_date_trans_time IS NULL) AS trans_date_trans_time,
       count(*) FILTER (WHERE cc_num IS NULL) AS cc_num,
       count(*) FILTER (WHERE merchant IS NULL) AS merchant,
       count(*) FILTER (WHERE category IS NULL) AS category,
       count(*) FILTER (WHERE amt IS NULL) AS amt,
       count(*) FILTER (WHERE first IS NULL) AS first,
       count(*) FILTER (WHERE last IS NULL) AS last,
       count(*) FILTER (WHERE gender IS NULL) AS gender,
       count(*) FILTER (WHERE city IS NULL) AS city,
       count(*) FILTER (WHERE state IS NULL) AS state,
       count(*) FILTER (WHERE zip IS NULL) AS zip,
       count(*) FILTER (WHERE job IS NULL) AS job,
       count(*) FILTER (WHERE dob IS NULL) AS dob,
       count(*) FILTER (WHERE merch_lat IS NULL) AS merch_lat,
       count(*) FILTER (WHERE merch_long IS NULL) AS merch_long,
       count(*) FILTER (WHERE is_fraud IS NULL) AS is_fraud,
       count(*) FILTER (WHERE source_file IS NULL) AS source_file,
       count(*) FILTER (WHERE ingestion_timestamp IS NULL) AS ingestion_timestamp,
       count(*) FILTER (WHERE load_date IS NULL) AS load_date,
       count(*) FILTER (WHERE batch_id IS NULL) AS batch_id,
       count(*) FILTER (WHERE transaction_timestamp IS NULL) AS transaction_timestamp,
       count(*) FILTER (WHERE transaction_year IS NULL) AS transaction_year,
       count(*) FILTER (WHERE transaction_month IS NULL) AS transaction_month,
       count(*) FILTER (WHERE transaction_day IS NULL) AS transaction_day,
       count(*) FILTER (WHERE customer_age IS NULL) AS customer_age,
       count(*) FILTER (WHERE dq_status IS NULL) AS dq_status
FROM silver
