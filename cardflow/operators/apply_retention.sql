-- Superseded files older than the 168-hour retention period.
SELECT DISTINCT file_path, table_name, removed_version, timezone('UTC', removed_at) AS removed_at, size_bytes
FROM table_files
WHERE removed_at IS NOT NULL AND removed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 168 HOURS
