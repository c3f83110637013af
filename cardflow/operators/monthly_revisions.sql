WITH batches AS (SELECT DISTINCT batch_id AS batch FROM bronze WHERE batch_id IS NOT NULL),
standing AS (
  SELECT b.batch, r.* FROM batches b JOIN bronze r ON r.batch_id <= b.batch WHERE r.trans_num IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY b.batch, r.trans_num
    ORDER BY r.ingestion_timestamp DESC NULLS LAST, r.source_file DESC NULLS LAST,
             r.trans_date_trans_time DESC NULLS LAST, r.cc_num DESC NULLS LAST, r.merchant DESC NULLS LAST,
             r.category DESC NULLS LAST, r.amt DESC NULLS LAST, r.first DESC NULLS LAST, r.last DESC NULLS LAST,
             r.gender DESC NULLS LAST, r.city DESC NULLS LAST, r.state DESC NULLS LAST, r.zip DESC NULLS LAST,
             r.job DESC NULLS LAST, r.dob DESC NULLS LAST, r.merch_lat DESC NULLS LAST,
             r.merch_long DESC NULLS LAST, r.is_fraud DESC NULLS LAST) = 1
),
timed AS (
  SELECT batch, amt,
         CASE WHEN regexp_full_match(trim(trans_date_trans_time), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN try_strptime(replace(trim(trans_date_trans_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS happened
  FROM standing WHERE amt > 0 AND floor(date_diff('day', dob, DATE '2024-07-01') / 365) > 18
),
totals AS (
  SELECT batch, year(happened) AS y, month(happened) AS m, count(*) AS n, CAST(sum(CAST(round(amt * 100) AS BIGINT)) AS BIGINT) AS c
  FROM timed GROUP BY ALL
),
months AS (SELECT DISTINCT y, m FROM totals),
figures AS (
  SELECT b.batch, months.y, months.m, coalesce(t.n, 0) AS n, coalesce(t.c, 0) AS c
  FROM batches b CROSS JOIN months
  LEFT JOIN totals t ON t.batch = b.batch AND t.y IS NOT DISTINCT FROM months.y AND t.m IS NOT DISTINCT FROM months.m
),
changes AS (
  SELECT *, n - lag(n, 1, 0) OVER earlier AS dn, c - lag(c, 1, 0) OVER earlier AS dc
  FROM figures WINDOW earlier AS (PARTITION BY y, m ORDER BY batch)
)
SELECT batch AS batch_id, CAST(y AS INTEGER) AS transaction_year, CAST(m AS INTEGER) AS transaction_month,
       n AS total_transactions, c / 100.0 AS total_amount, dn AS transactions_change, dc / 100.0 AS amount_change
FROM changes WHERE dn <> 0 OR dc <> 0
