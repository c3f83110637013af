-- The raw layer once every landed file has been ingested.
SELECT * FROM bronze
