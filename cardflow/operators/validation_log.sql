-- The audit log, newest first.
SELECT validation_type AS validation_name, status, details,
       timezone('UTC', validation_timestamp) AS validation_timestamp, executed_by
FROM recon_results ORDER BY validation_timestamp DESC
