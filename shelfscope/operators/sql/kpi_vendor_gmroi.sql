-- Quarterly GMROI per vendor on lines with positive price and cost.
WITH g AS (
  SELECT p.vendor_id, date_trunc('quarter', t.transaction_date)::DATE AS quarter,
         sum(i.quantity * i.unit_price) AS gmv, sum(i.quantity * p.cost) AS cost
  FROM transaction_items i JOIN transactions t ON t.transaction_id = i.transaction_id
  JOIN products p ON p.item_id = i.item_id
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0 AND i.unit_price > 0 AND p.cost > 0
    AND p.vendor_id IN (SELECT vendor_id FROM vendor_master)
  GROUP BY 1, 2)
SELECT vendor_id, quarter, gmv, cost, (gmv - cost)::DOUBLE / cost::DOUBLE AS gmroi,
       CASE WHEN (gmv - cost)::DOUBLE / cost::DOUBLE >= 1.5 THEN 'META' WHEN (gmv - cost)::DOUBLE / cost::DOUBLE < 1 THEN 'RIESGO' ELSE 'VIGILAR' END AS status
FROM g
