-- First and last load and number of batches of the raw layer.
SELECT min(ingestion_timestamp) AS first_load, max(ingestion_timestamp) AS last_load,
       count(DISTINCT batch_id) AS total_batches
FROM bronze
