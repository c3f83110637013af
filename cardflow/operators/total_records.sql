-- Count of cleaned transactions.
SELECT count(*) AS total_records FROM silver
