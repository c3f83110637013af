WITH held AS (
  SELECT CAST(transaction_timestamp AS DATE) AS day, count(*) AS n FROM silver WHERE transaction_timestamp IS NOT NULL GROUP BY day
),
days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS transaction_date FROM held
),
volume AS (SELECT transaction_date, coalesce(n, 0) AS transactions FROM days LEFT JOIN held ON day = transaction_date),
usual AS (
  SELECT d.transaction_date, d.transactions, CASE WHEN count(e.transactions) = 8 THEN median(e.transactions) END AS usual_transactions
  FROM volume d LEFT JOIN volume e ON date_diff('day', e.transaction_date, d.transaction_date) IN (7, 14, 21, 28, 35, 42, 49, 56)
  GROUP BY d.transaction_date, d.transactions
)
SELECT transaction_date, transactions, usual_transactions, transactions < usual_transactions / 2 AS is_short FROM usual
