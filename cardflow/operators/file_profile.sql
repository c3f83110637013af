-- Live files, bytes and rows per stored table.
WITH f AS (SELECT DISTINCT * FROM table_files)
SELECT table_name,
       count(*) FILTER (WHERE removed_version IS NULL) AS live_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE removed_version IS NULL), 0) AS BIGINT) AS live_bytes,
       CAST(sum(n_rows) FILTER (WHERE removed_version IS NULL) AS BIGINT) AS live_rows,
       CAST(sum(n_rows) FILTER (WHERE removed_version IS NULL) AS DOUBLE)
         / nullif(count(n_rows) FILTER (WHERE removed_version IS NULL), 0) AS avg_rows_per_file,
       count(*) FILTER (WHERE removed_version IS NULL AND n_rows = 0) AS empty_files
FROM f GROUP BY table_name
