-- Stock-out runs of three or more empty days between two sale days, found on a full calendar spine.
WITH d AS (
  SELECT t.store_id, i.item_id, t.transaction_date AS d, sum(i.quantity * i.unit_price) AS rev
  FROM transaction_items i JOIN transactions t ON t.transaction_id = i.transaction_id
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0 AND i.unit_price > 0 GROUP BY 1, 2, 3),
p AS (
  SELECT store_id, item_id, min(d) AS f, max(d) AS l, count(*) AS n, sum(rev)::DOUBLE / count(*) AS avg_rev
  FROM d GROUP BY 1, 2 HAVING count(*) >= 7),
spine AS (
  SELECT p.store_id, p.item_id, p.avg_rev, CAST(s.day AS DATE) AS day
  FROM p, LATERAL (SELECT unnest(generate_series(p.f, p.l, INTERVAL 1 DAY)) AS day) s),
marked AS (
  SELECT spine.*, d.d IS NULL AS empty,
         sum(CASE WHEN d.d IS NULL THEN 0 ELSE 1 END) OVER (PARTITION BY spine.store_id, spine.item_id ORDER BY spine.day) AS island
  FROM spine LEFT JOIN d ON d.store_id = spine.store_id AND d.item_id = spine.item_id AND d.d = spine.day),
runs AS (
  SELECT store_id, item_id, island, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days, any_value(avg_rev) AS avg_rev
  FROM marked WHERE empty GROUP BY 1, 2, 3 HAVING count(*) >= 3)
SELECT r.store_id, s.store_name, s.country, s.format, r.item_id, pr.item_name, pr.category, pr.vendor_id, v.vendor_name,
       r.gap_start, r.gap_end, r.gap_days::INTEGER AS gap_days,
       floor(r.avg_rev * 100 + 0.5) / 100 + 0.0 AS avg_daily_gmv,
       floor(r.gap_days * r.avg_rev * 100 + 0.5) / 100 + 0.0 AS lost_gmv
FROM runs r JOIN stores s ON s.store_id = r.store_id JOIN products pr ON pr.item_id = r.item_id
JOIN vendor_master v ON v.vendor_id = pr.vendor_id
