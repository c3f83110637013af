-- Bronze and silver layers as DuckDB views over card_txns and landing_files.
-- Prefixed to every reference query that reads a layer.
WITH bronze AS (
  SELECT t.trans_num, t.trans_date_trans_time, t.cc_num, t.merchant, t.category, t.amt,
         t.first, t.last, t.gender, t.city, t.state, t.zip, t.job, t.dob,
         t.merch_lat, t.merch_long, t.is_fraud, t.source_file,
         timezone('UTC', m.landed_at) AS ingestion_timestamp,
         CAST(timezone('UTC', m.landed_at) AS DATE) AS load_date,
         m.batch_id
  FROM card_txns t LEFT JOIN landing_files m ON t.source_file = m.source_file
),
survivors AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trans_num
      ORDER BY ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST,
               trans_date_trans_time DESC NULLS LAST, cc_num DESC NULLS LAST, merchant DESC NULLS LAST,
               category DESC NULLS LAST, amt DESC NULLS LAST, first DESC NULLS LAST, last DESC NULLS LAST,
               gender DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip DESC NULLS LAST,
               job DESC NULLS LAST, dob DESC NULLS LAST, merch_lat DESC NULLS LAST,
               merch_long DESC NULLS LAST, is_fraud DESC NULLS LAST, load_date DESC NULLS LAST,
               batch_id DESC NULLS LAST) AS rn
    FROM bronze WHERE trans_num IS NOT NULL) WHERE rn = 1
),
derived AS (
  SELECT trans_num, trans_date_trans_time, cc_num, upper(merchant) AS merchant,
         upper(category) AS category, amt, first, last, upper(gender) AS gender,
         array_to_string(list_transform(string_split(lower(city), ' '),
                                        lambda w: upper(w[1]) || w[2:]), ' ') AS city,
         upper(state) AS state, zip, job, dob, merch_lat, merch_long, is_fraud, source_file,
         ingestion_timestamp, load_date, batch_id,
         CASE WHEN regexp_full_match(trim(trans_date_trans_time),
                                     '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN try_strptime(replace(trim(trans_date_trans_time), 'T', ' '), '%Y-%m-%d %H:%M:%S')
         END AS transaction_timestamp,
         CAST(floor(date_diff('day', dob, DATE '2024-07-01') / 365) AS BIGINT) AS customer_age
  FROM survivors
),
silver AS (
  SELECT trans_num, trans_date_trans_time, cc_num, merchant, category, amt, first, last, gender,
         city, state, zip, job, dob, merch_lat, merch_long, is_fraud, source_file,
         ingestion_timestamp, load_date, batch_id, transaction_timestamp,
         CAST(year(transaction_timestamp) AS INTEGER) AS transaction_year,
         CAST(month(transaction_timestamp) AS INTEGER) AS transaction_month,
         CAST(day(transaction_timestamp) AS INTEGER) AS transaction_day,
         customer_age,
         CASE WHEN amt IS NULL OR merchant IS NULL THEN 'FAILED' ELSE 'PASSED' END AS dq_status
  FROM derived
  WHERE amt > 0 AND customer_age > 18
)
