-- Keys held by more than one cleaned row.
WITH k AS (SELECT count(*) AS n FROM (SELECT trans_num FROM silver GROUP BY trans_num HAVING count(*) > 1))
SELECT 'Duplicate' AS validation_type, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status, n AS duplicate_keys FROM k
