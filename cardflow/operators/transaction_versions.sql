WITH copies AS (
  SELECT * FROM bronze WHERE trans_num IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY trans_num, ingestion_timestamp, source_file
    ORDER BY trans_date_trans_time NULLS FIRST, cc_num NULLS FIRST, merchant NULLS FIRST, category NULLS FIRST,
             amt NULLS FIRST, first NULLS FIRST, last NULLS FIRST, gender NULLS FIRST, city NULLS FIRST,
             state NULLS FIRST, zip NULLS FIRST, job NULLS FIRST, dob NULLS FIRST, merch_lat NULLS FIRST,
             merch_long NULLS FIRST, is_fraud NULLS FIRST) = 1
),
compared AS (
  SELECT *, row_number() OVER landed AS place,
         concat_ws(',',
           CASE WHEN trans_date_trans_time IS DISTINCT FROM lag(trans_date_trans_time) OVER landed THEN 'trans_date_trans_time' END,
           CASE WHEN cc_num IS DISTINCT FROM lag(cc_num) OVER landed THEN 'cc_num' END,
           CASE WHEN merchant IS DISTINCT FROM lag(merchant) OVER landed THEN 'merchant' END,
           CASE WHEN category IS DISTINCT FROM lag(category) OVER landed THEN 'category' END,
           CASE WHEN amt IS DISTINCT FROM lag(amt) OVER landed THEN 'amt' END,
           CASE WHEN first IS DISTINCT FROM lag(first) OVER landed THEN 'first' END,
           CASE WHEN last IS DISTINCT FROM lag(last) OVER landed THEN 'last' END,
           CASE WHEN gender IS DISTINCT FROM lag(gender) OVER landed THEN 'gender' END,
           CASE WHEN city IS DISTINCT FROM lag(city) OVER landed THEN 'city' END,
           CASE WHEN state IS DISTINCT FROM lag(state) OVER landed THEN 'state' END,
           CASE WHEN zip IS DISTINCT FROM lag(zip) OVER landed THEN 'zip' END,
           CASE WHEN job IS DISTINCT FROM lag(job) OVER landed THEN 'job' END,
           CASE WHEN dob IS DISTINCT FROM lag(dob) OVER landed THEN 'dob' END,
           CASE WHEN merch_lat IS DISTINCT FROM lag(merch_lat) OVER landed THEN 'merch_lat' END,
           CASE WHEN merch_long IS DISTINCT FROM lag(merch_long) OVER landed THEN 'merch_long' END,
           CASE WHEN is_fraud IS DISTINCT FROM lag(is_fraud) OVER landed THEN 'is_fraud' END) AS changes
  FROM copies
  WINDOW landed AS (PARTITION BY trans_num ORDER BY ingestion_timestamp NULLS FIRST, source_file)
)
SELECT trans_num, row_number() OVER later AS version, ingestion_timestamp AS valid_from,
       lead(ingestion_timestamp) OVER later AS valid_to, CASE WHEN place > 1 THEN changes END AS changed_columns,
       trans_date_trans_time, cc_num, merchant, category, amt, first, last, gender, city, state, zip, job, dob,
       merch_lat, merch_long, is_fraud, source_file
FROM compared WHERE place = 1 OR changes <> ''
WINDOW later AS (PARTITION BY trans_num ORDER BY place)
