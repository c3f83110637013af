-- Small live files per partition to compact, and the files written in their place.
WITH f AS (SELECT DISTINCT * FROM table_files),
s AS (
  SELECT table_name, partition_value, count(*) AS files_before, CAST(sum(size_bytes) AS BIGINT) AS bytes_before,
         CAST(sum(n_rows) AS BIGINT) AS rows_before
  FROM f WHERE removed_version IS NULL AND size_bytes < 134217728
  GROUP BY table_name, partition_value HAVING count(*) >= 2)
SELECT *, CAST(greatest(1, ceil(bytes_before / 134217728.0)) AS BIGINT) AS files_after FROM s
