-- Amount on fraud-labelled rows as currency text.
SELECT CASE WHEN count(*) > 0 THEN '$' || format('{:,.2f}',
         CAST(coalesce(sum(CASE WHEN is_fraud = 1 THEN CAST(round(amt * 100) AS BIGINT) ELSE 0 END), 0) AS DOUBLE) / 100) END
       AS total_fraud_loss
FROM silver
