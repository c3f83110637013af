-- Per load batch: rows and rows whose transaction time precedes the previous batch's landing.
WITH batched AS (SELECT * FROM bronze WHERE batch_id IS NOT NULL),
per_batch AS (SELECT batch_id, max(ingestion_timestamp) AS landed FROM batched GROUP BY batch_id),
prev AS (SELECT batch_id, lag(landed) OVER (ORDER BY batch_id) AS prev_landed FROM per_batch),
rows AS (
  SELECT b.batch_id,
         CASE WHEN regexp_full_match(trim(trans_date_trans_time), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN try_strptime(replace(trim(trans_date_trans_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
         p.prev_landed
  FROM batched b JOIN prev p USING (batch_id)),
agg AS (
  SELECT batch_id, count(*) AS total_rows, count(*) FILTER (WHERE ts < prev_landed) AS late_rows,
         min(ts) FILTER (WHERE ts < prev_landed) AS oldest
  FROM rows GROUP BY batch_id)
SELECT batch_id, total_rows, late_rows,
       CAST((20000 * late_rows + total_rows) // (2 * total_rows) AS DOUBLE) / 100 AS late_pct,
       strftime(oldest, '%Y-%m') AS oldest_late_month
FROM agg ORDER BY batch_id
