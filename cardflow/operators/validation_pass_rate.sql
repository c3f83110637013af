-- Pass rate per batch.
WITH b AS (SELECT batch_id, count(*) FILTER (WHERE status = 'PASS') AS p, count(*) AS t FROM recon_results GROUP BY batch_id)
SELECT batch_id, CAST((200 * p + t) // (2 * t) AS VARCHAR) || '%' AS validation_pass_rate,
       CAST(p AS VARCHAR) || '/' || CAST(t AS VARCHAR) || ' Checks Passed' AS validation_summary
FROM b
