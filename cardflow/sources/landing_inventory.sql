-- Landed files per load batch.
SELECT batch_id, count(*) AS file_count, CAST(sum(n_bytes) AS BIGINT) AS total_bytes,
       timezone('UTC', min(landed_at)) AS first_landed, timezone('UTC', max(landed_at)) AS last_landed
FROM landing_files GROUP BY batch_id
