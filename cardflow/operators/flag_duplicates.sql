-- Raw rows with their copy count and whether they are surplus copies.
WITH classified AS (
  SELECT *, CASE WHEN trans_num IS NULL THEN 'null_key' WHEN rn > 1 THEN 'duplicate'
                 WHEN NOT coalesce(amt > 0, false) THEN 'bad_amount'
                 WHEN NOT coalesce(age > 18, false) THEN 'bad_age' ELSE 'kept' END AS outcome
  FROM (SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST,
               trans_date_trans_time DESC NULLS LAST, cc_num DESC NULLS LAST, merchant DESC NULLS LAST,
               category DESC NULLS LAST, amt DESC NULLS LAST, first DESC NULLS LAST, last DESC NULLS LAST,
               gender DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip DESC NULLS LAST,
               job DESC NULLS LAST, dob DESC NULLS LAST, merch_lat DESC NULLS LAST,
               merch_long DESC NULLS LAST, is_fraud DESC NULLS LAST, load_date DESC NULLS LAST,
               batch_id DESC NULLS LAST) AS rn,
               count(*) OVER (PARTITION BY trans_num) AS copy_count,
               CAST(floor(date_diff('day', dob, DATE '2024-07-01') / 365) AS BIGINT) AS age
        FROM bronze))
SELECT trans_num, trans_date_trans_time, cc_num, merchant, category, amt, first, last, gender, city, state, zip, job, dob, merch_lat, merch_long, is_fraud, source_file, ingestion_timestamp, load_date, batch_id, copy_count, CASE WHEN trans_num IS NULL THEN false ELSE rn > 1 END AS is_surplus FROM classified
