-- Counts of invalid line prices and quantities and of non-positive product costs.
WITH i AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE unit_price = 0 AND was_on_promo = false) AS a,
         count(*) FILTER (WHERE unit_price = 0 AND was_on_promo = true) AS b,
         count(*) FILTER (WHERE unit_price < 0) AS c,
         count(*) FILTER (WHERE quantity <= 0) AS d
  FROM transaction_items),
p AS (SELECT count(*) AS n, count(*) FILTER (WHERE cost <= 0) AS e FROM products)
SELECT 'zero_price_no_promo' AS check_name, a AS n, floor(100.0 * a / i.n * 10000 + 0.5) / 10000 + 0.0 AS pct FROM i
UNION ALL SELECT 'zero_price_promo', b, floor(100.0 * b / i.n * 10000 + 0.5) / 10000 + 0.0 FROM i
UNION ALL SELECT 'negative_price', c, floor(100.0 * c / i.n * 10000 + 0.5) / 10000 + 0.0 FROM i
UNION ALL SELECT 'quantity_not_positive', d, floor(100.0 * d / i.n * 10000 + 0.5) / 10000 + 0.0 FROM i
UNION ALL SELECT 'cost_not_positive', e, floor(100.0 * e / p.n * 10000 + 0.5) / 10000 + 0.0 FROM p
