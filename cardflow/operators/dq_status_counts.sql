-- Cleaned rows per quality status.
SELECT dq_status, count(*) AS total_records FROM silver GROUP BY dq_status
