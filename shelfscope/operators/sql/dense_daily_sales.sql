-- Gap-free daily revenue per qualifying store-item pair between its first and last sale day.
WITH d AS (
  SELECT t.store_id, i.item_id, t.transaction_date AS d, sum(i.quantity * i.unit_price) AS rev
  FROM transaction_items i JOIN transactions t ON t.transaction_id = i.transaction_id
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0 AND i.unit_price > 0 GROUP BY 1, 2, 3),
p AS (SELECT store_id, item_id, min(d) AS f, max(d) AS l FROM d GROUP BY 1, 2 HAVING count(*) >= 7),
spine AS (
  SELECT p.store_id, p.item_id, CAST(s.day AS DATE) AS day
  FROM p, LATERAL (SELECT unnest(generate_series(p.f, p.l, INTERVAL 1 DAY)) AS day) s)
SELECT spine.store_id, spine.item_id, spine.day AS sale_date, coalesce(d.rev, 0) AS revenue, d.d IS NULL AS no_sale
FROM spine LEFT JOIN d ON d.store_id = spine.store_id AND d.item_id = spine.item_id AND d.d = spine.day
