-- Distinct cards, merchants and merchant-category pairs.
SELECT count(DISTINCT cc_num) AS unique_customers, count(DISTINCT merchant) AS unique_merchants,
       (SELECT count(*) FROM (SELECT DISTINCT merchant, category FROM silver)) AS unique_merchant_categories
FROM silver
