-- Row and column counts of the input tables.
SELECT 'card_txns' AS table_name, count(*) AS row_count, 18 AS column_count FROM card_txns
UNION ALL SELECT 'landing_files', count(*), 5 FROM landing_files
UNION ALL SELECT 'recon_results', count(*), 7 FROM recon_results
UNION ALL SELECT 'table_files', count(*), 10 FROM table_files
