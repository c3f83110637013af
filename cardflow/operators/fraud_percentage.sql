-- Share of fraud-labelled cleaned transactions, in percent.
SELECT CAST((20000 * coalesce(sum(is_fraud), 0) + count(*)) // nullif(2 * count(*), 0) AS DOUBLE) / 100 AS fraud_percentage
FROM silver
