-- Rows and share of all rows per quality status.
WITH c AS (SELECT dq_status, count(*) AS record_count FROM silver GROUP BY dq_status)
SELECT dq_status, record_count,
       CAST((20000 * record_count + sum(record_count) OVER ()) // (2 * sum(record_count) OVER ()) AS DOUBLE) / 100 AS percentage
FROM c
