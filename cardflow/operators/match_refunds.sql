WITH rejected AS (
  SELECT trans_num, cc_num, transaction_timestamp AS refund_timestamp, -amt AS refund_amount, trim(merchant, ' ') AS shop
  FROM derived WHERE amt < 0
)
SELECT r.trans_num, r.cc_num, r.refund_timestamp, r.refund_amount, s.trans_num AS purchase_trans_num,
       s.transaction_timestamp AS purchase_timestamp, s.amt AS purchase_amount
FROM rejected r LEFT JOIN silver s
  ON s.cc_num = r.cc_num AND trim(s.merchant, ' ') = r.shop AND s.transaction_timestamp <= r.refund_timestamp AND s.amt >= r.refund_amount
QUALIFY row_number() OVER (PARTITION BY r.trans_num ORDER BY s.amt = r.refund_amount DESC, s.transaction_timestamp DESC, s.trans_num) = 1
