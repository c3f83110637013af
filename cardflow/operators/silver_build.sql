-- The cleaned layer.
SELECT * FROM silver
