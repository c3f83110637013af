-- Cleaned rows with a non-positive amount.
WITH v AS (SELECT count(*) FILTER (WHERE amt <= 0) AS n FROM silver)
SELECT 'Business Rule' AS validation_type, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status, n AS violations FROM v
