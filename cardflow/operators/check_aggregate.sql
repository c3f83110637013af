-- Total amounts of the raw and cleaned layers.
WITH t AS (
  SELECT (SELECT sum(CAST(round(amt * 100) AS BIGINT)) FROM bronze) AS s,
         (SELECT sum(CAST(round(amt * 100) AS BIGINT)) FROM silver) AS d)
SELECT 'Aggregate' AS validation_type, CASE WHEN s IS NOT DISTINCT FROM d THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(s AS DOUBLE) / 100 AS src_total, CAST(d AS DOUBLE) / 100 AS dst_total
FROM t
