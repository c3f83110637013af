-- Stored verdicts with a pass or fail mark, newest first.
SELECT validation_type, CASE WHEN status = 'PASS' THEN '✅ PASS' ELSE '❌ FAIL' END AS status,
       strftime(timezone('UTC', validation_timestamp), '%Y-%m-%d %H:%M:%S') AS validation_time
FROM recon_results ORDER BY validation_timestamp DESC
