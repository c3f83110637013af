-- Cleaned rows with a negative amount.
SELECT count(*) FILTER (WHERE amt < 0) AS negative_amount_count FROM silver
