-- Earliest and latest transaction time and the days between.
SELECT min(transaction_timestamp) AS earliest_transaction, max(transaction_timestamp) AS latest_transaction,
       CAST(date_diff('day', CAST(min(transaction_timestamp) AS DATE), CAST(max(transaction_timestamp) AS DATE)) AS INTEGER) AS days_span
FROM silver
