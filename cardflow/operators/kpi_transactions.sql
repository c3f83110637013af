-- Transaction count as display text.
SELECT format('{:,}', count(*)) AS total_transactions FROM silver
