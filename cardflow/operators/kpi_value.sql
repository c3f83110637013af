-- Total value as currency text.
SELECT CASE WHEN count(*) > 0 THEN '$' || format('{:,.2f}', CAST(coalesce(sum(CAST(round(amt * 100) AS BIGINT)), 0) AS DOUBLE) / 100) END
       AS total_transaction_value
FROM silver
