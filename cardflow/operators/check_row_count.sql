-- Row counts of the raw and cleaned layers.
SELECT 'Row Count' AS validation_type, CASE WHEN s = d THEN 'PASS' ELSE 'FAIL' END AS status,
       s AS src_rows, d AS dst_rows
FROM (SELECT (SELECT count(*) FROM bronze) AS s, (SELECT count(*) FROM silver) AS d)
