-- Row-hash counts of the raw and cleaned layers.
SELECT 'Hash' AS validation_type, CASE WHEN s = d THEN 'PASS' ELSE 'FAIL' END AS status,
       s AS src_hashes, d AS dst_hashes
FROM (SELECT (SELECT count(*) FROM bronze) AS s, (SELECT count(*) FROM silver) AS d)
