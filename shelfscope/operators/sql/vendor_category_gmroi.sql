-- Margin, GMROI, velocity and risk band per vendor and category.
WITH c AS (SELECT max(transaction_date) AS cutoff FROM transactions WHERE status = 'COMPLETED'),
v AS (SELECT (cutoff - (date_trunc('year', cutoff) - INTERVAL 1 YEAR)::DATE + 1) AS days FROM c),
g AS (
  SELECT p.vendor_id, vm.vendor_name, vm.tier AS vendor_tier, p.category, count(DISTINCT i.item_id) AS active_skus,
         sum(i.quantity) AS units, sum(i.quantity * i.unit_price) AS gmv, sum(i.quantity * p.cost) AS cost
  FROM transaction_items i
  JOIN transactions t ON t.transaction_id = i.transaction_id
  JOIN products p ON p.item_id = i.item_id
  JOIN vendor_master vm ON vm.vendor_id = p.vendor_id
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0 AND i.unit_price > 0 AND p.cost > 0
  GROUP BY 1, 2, 3, 4)
SELECT vendor_id, vendor_name, vendor_tier, category, active_skus, units, gmv, cost, gmv - cost AS margin,
       sign((gmv - cost)::DOUBLE / cost::DOUBLE) * floor(abs((gmv - cost)::DOUBLE / cost::DOUBLE) * 10000 + 0.5) / 10000 + 0.0 AS gmroi,
       sign(100.0 * (gmv - cost)::DOUBLE / gmv::DOUBLE) * floor(abs(100.0 * (gmv - cost)::DOUBLE / gmv::DOUBLE) * 100 + 0.5) / 100 + 0.0 AS margin_pct,
       floor(units::DOUBLE / v.days * 100 + 0.5) / 100 + 0.0 AS units_per_day,
       CASE WHEN (gmv - cost)::DOUBLE / cost::DOUBLE < 1 THEN 'GMROI_CRITICO'
            WHEN (gmv - cost)::DOUBLE / cost::DOUBLE < 1.5 THEN 'GMROI_BAJO'
            WHEN (gmv - cost)::DOUBLE / cost::DOUBLE < 2.5 THEN 'GMROI_NORMAL' ELSE 'GMROI_ALTO' END AS class
FROM g CROSS JOIN v
