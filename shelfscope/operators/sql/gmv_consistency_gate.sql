-- Header against line GMV of valid tickets, with the pass flag at 0.01%.
WITH h AS (SELECT sum(total_amount) AS header_gmv FROM transactions WHERE status = 'COMPLETED' AND total_amount > 0),
l AS (
  SELECT sum(i.quantity * i.unit_price) AS line_gmv FROM transaction_items i
  JOIN transactions t ON t.transaction_id = i.transaction_id WHERE t.status = 'COMPLETED' AND t.total_amount > 0)
SELECT header_gmv, line_gmv, 100.0 * abs(line_gmv - header_gmv)::DOUBLE / header_gmv::DOUBLE AS diff_pct,
       100.0 * abs(line_gmv - header_gmv)::DOUBLE / header_gmv::DOUBLE <= 0.01 AS passed
FROM h, l
