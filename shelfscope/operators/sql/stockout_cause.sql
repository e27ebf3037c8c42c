-- Items with low coverage in some stores, classed as supply or demand problems.
WITH l AS (
  SELECT t.store_id, i.item_id, t.transaction_date AS d, (i.quantity * i.unit_price) AS rev
  FROM transaction_items i JOIN transactions t ON t.transaction_id = i.transaction_id
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0),
a AS (SELECT store_id, item_id, min(d) AS f, max(d) AS l, count(DISTINCT d) AS n, avg(rev)::DOUBLE AS r FROM l GROUP BY 1, 2),
cov AS (
  SELECT a.store_id, a.item_id, p.item_name, p.category, p.vendor_id, v.vendor_name, s.format, s.country,
         (a.l - a.f + 1)::INTEGER AS span_days, (a.l - a.f + 1) - a.n AS missing_days,
         floor(100.0 * a.n / (a.l - a.f + 1) * 10 + 0.5) / 10 + 0.0 AS coverage_pct, a.r AS avg_line_revenue
  FROM a JOIN stores s ON s.store_id = a.store_id JOIN products p ON p.item_id = a.item_id
  JOIN vendor_master v ON v.vendor_id = p.vendor_id)
SELECT item_id, any_value(item_name) AS item_name, any_value(category) AS category, any_value(vendor_id) AS vendor_id,
       any_value(vendor_name) AS vendor_name, count(*) AS stores_affected, avg(coverage_pct) AS mean_coverage_pct,
       CASE WHEN count(*) >= 3 THEN 'ABASTECIMIENTO' WHEN count(*) = 1 THEN 'DEMANDA' ELSE 'SIN_CLASIFICAR' END AS cause
FROM cov WHERE coverage_pct < 50 GROUP BY item_id
