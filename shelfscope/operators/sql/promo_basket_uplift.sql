-- Basket value and units with and without a promoted line in each category.
WITH u AS (SELECT transaction_id, sum(quantity) AS units FROM transaction_items GROUP BY 1),
c AS (
  SELECT i.transaction_id, p.category, bool_or(i.was_on_promo) AS promoted
  FROM transaction_items i JOIN products p ON p.item_id = i.item_id GROUP BY 1, 2),
b AS (
  SELECT c.category, c.promoted, t.total_amount::DOUBLE AS amt, u.units::DOUBLE AS units
  FROM c JOIN u USING (transaction_id) JOIN transactions t ON t.transaction_id = c.transaction_id
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0),
s AS (
  SELECT category,
         count(*) FILTER (WHERE NOT promoted) AS n0, avg(amt) FILTER (WHERE NOT promoted) AS t0, avg(units) FILTER (WHERE NOT promoted) AS u0,
         count(*) FILTER (WHERE promoted) AS n1, avg(amt) FILTER (WHERE promoted) AS t1, avg(units) FILTER (WHERE promoted) AS u1
  FROM b GROUP BY 1)
SELECT category, n0 AS n_without, floor(t0 * 100 + 0.5) / 100 + 0.0 AS ticket_without, floor(u0 * 100 + 0.5) / 100 + 0.0 AS units_without,
       n1 AS n_with, floor(t1 * 100 + 0.5) / 100 + 0.0 AS ticket_with, floor(u1 * 100 + 0.5) / 100 + 0.0 AS units_with,
       sign(t1 - t0) * floor(abs(t1 - t0) * 100 + 0.5) / 100 + 0.0 AS ticket_uplift,
       sign(100 * (t1 - t0) / t0) * floor(abs(100 * (t1 - t0) / t0) * 100 + 0.5) / 100 + 0.0 AS ticket_uplift_pct,
       sign(100 * (u1 - u0) / u0) * floor(abs(100 * (u1 - u0) / u0) * 100 + 0.5) / 100 + 0.0 AS units_uplift_pct,
       CASE WHEN t1 > t0 AND u1 > u0 THEN 'BASKET_UPLIFT_REAL' WHEN t1 > t0 THEN 'SOLO_EFECTO_PRECIO'
            WHEN u1 > u0 THEN 'VOLUMEN_SIN_TICKET_EXTRA' ELSE 'SIN_EFECTO_CLARO' END AS verdict
FROM s
