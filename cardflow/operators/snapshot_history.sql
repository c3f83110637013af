-- Version history per stored table.
WITH f AS (SELECT DISTINCT * FROM table_files),
ev AS (
  SELECT table_name, added_version AS version, added_at AS ts, operation, n_rows, 1 AS is_add FROM f
  UNION ALL
  SELECT table_name, removed_version, removed_at, NULL, NULL, 0 FROM f WHERE removed_version IS NOT NULL)
SELECT table_name, version,
       timezone('UTC', coalesce(min(ts) FILTER (WHERE is_add = 1), min(ts) FILTER (WHERE is_add = 0))) AS committed_at,
       max(operation) FILTER (WHERE is_add = 1) AS operation,
       count(*) FILTER (WHERE is_add = 1) AS files_added,
       CAST(sum(n_rows) FILTER (WHERE is_add = 1) AS BIGINT) AS rows_added,
       count(*) FILTER (WHERE is_add = 0) AS files_removed
FROM ev GROUP BY table_name, version ORDER BY table_name, version DESC
