WITH earlier AS (
  SELECT s.trans_num AS of, e.*, date_diff('second', e.transaction_timestamp, s.transaction_timestamp) AS gap
  FROM silver s JOIN silver e ON e.cc_num = s.cc_num AND e.transaction_timestamp < s.transaction_timestamp
),
sums AS (
  SELECT of, count(*) FILTER (gap <= 86400) AS txns, coalesce(sum(CAST(round(amt * 100) AS BIGINT)) FILTER (gap <= 86400), 0) AS cents,
         min(gap) AS gap
  FROM earlier GROUP BY of
),
stops AS (
  SELECT of, merch_lat AS lat, merch_long AS lon FROM earlier WHERE merch_lat IS NOT NULL AND merch_long IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY of ORDER BY gap, trans_num) = 1
)
SELECT trans_num, cc_num, transaction_timestamp,
       CASE WHEN transaction_timestamp IS NOT NULL THEN coalesce(txns, 0) END AS txns_24h,
       CASE WHEN transaction_timestamp IS NOT NULL THEN coalesce(cents, 0) / 100.0 END AS amount_24h,
       gap AS seconds_since_last,
       CASE WHEN merch_lat IS NOT NULL AND merch_long IS NOT NULL AND lat IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(merch_lat - lat) / 2), 2)
         + cos(radians(merch_lat)) * cos(radians(lat)) * pow(sin(radians(merch_long - lon) / 2), 2)))) END AS km_since_last
FROM silver LEFT JOIN sums ON sums.of = trans_num LEFT JOIN stops ON stops.of = trans_num
