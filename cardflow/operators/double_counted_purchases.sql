SELECT cc_num, transaction_timestamp, trim(merchant) AS merchant, amt, count(*) AS copies,
       round(amt * (count(*) - 1), 2) AS excess_amount, list_sort(list(trans_num)) AS trans_nums
FROM silver WHERE transaction_timestamp IS NOT NULL
GROUP BY cc_num, transaction_timestamp, trim(merchant), amt HAVING count(*) > 1
