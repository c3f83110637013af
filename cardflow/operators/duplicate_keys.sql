-- Repeated keys of the cleaned layer.
SELECT trans_num, count(*) AS duplicate_count FROM silver GROUP BY trans_num HAVING count(*) > 1
