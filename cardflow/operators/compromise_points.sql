WITH frauds AS (
  SELECT cc_num, min(transaction_timestamp) AS first_fraud FROM silver WHERE is_fraud = 1 GROUP BY cc_num
),
counted AS (
  SELECT trim(merchant, ' ') AS merchant, cc_num, coalesce(first_fraud <= transaction_timestamp + INTERVAL 720 HOUR, false) AS soon
  FROM silver LEFT JOIN frauds USING (cc_num)
  WHERE transaction_timestamp IS NOT NULL AND trim(merchant, ' ') <> '' AND (first_fraud IS NULL OR transaction_timestamp < first_fraud)
)
SELECT merchant, count(*) AS purchases, count(*) FILTER (soon) AS before_fraud, count(DISTINCT cc_num) FILTER (soon) AS cards_before_fraud,
       before_fraud / purchases / nullif((SELECT avg(CAST(soon AS INT)) FROM counted), 0) AS lift
FROM counted GROUP BY merchant
