-- Occurrences per day, validation and status.
SELECT CAST(timezone('UTC', validation_timestamp) AS DATE) AS validation_date, validation_type AS validation_name,
       status, count(*) AS occurrence_count
FROM recon_results GROUP BY ALL
ORDER BY validation_date DESC, validation_name NULLS LAST, status NULLS LAST
