-- Fraud share as percent text with two decimals.
SELECT printf('%.2f', ((20000 * coalesce(sum(is_fraud), 0) + count(*)) // nullif(2 * count(*), 0)) / 100.0) || '%' AS fraud_rate
FROM silver
