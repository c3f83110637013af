-- Landed row files matched against the landing manifest.
WITH counts AS (SELECT source_file, count(*) AS n FROM card_txns GROUP BY source_file),
both_sides AS (
  SELECT coalesce(c.source_file, m.source_file) AS source_file, m.source_file IS NOT NULL AS in_manifest,
         coalesce(c.n, 0) AS row_count, m.batch_id, timezone('UTC', m.landed_at) AS landed_at
  FROM counts c FULL OUTER JOIN landing_files m ON c.source_file = m.source_file)
SELECT source_file, in_manifest, CAST(row_count AS BIGINT) AS row_count, batch_id, landed_at,
       CASE WHEN NOT in_manifest THEN 'unlisted' WHEN row_count = 0 THEN 'empty'
            WHEN batch_id IS NULL THEN 'unassigned' ELSE 'ok' END AS file_state
FROM both_sides
