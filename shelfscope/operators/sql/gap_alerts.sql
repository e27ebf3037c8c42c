-- Stores classed by their longest gap in completed sales.
WITH d AS (SELECT store_id, transaction_date AS d FROM transactions WHERE status = 'COMPLETED' GROUP BY 1, 2),
g AS (SELECT store_id, d - lag(d) OVER (PARTITION BY store_id ORDER BY d) - 1 AS gap FROM d),
m AS (SELECT store_id, coalesce(max(gap), 0)::INTEGER AS max_gap_days FROM g GROUP BY 1)
SELECT coalesce(s.store_id, m.store_id) AS store_id, s.store_name, s.country, s.format, m.max_gap_days,
       CASE WHEN m.max_gap_days IS NULL THEN 'SIN_VENTAS' WHEN m.max_gap_days >= 7 THEN 'ROJO'
            WHEN m.max_gap_days >= 3 THEN 'AMARILLO' ELSE 'NORMAL' END AS level
FROM stores s FULL OUTER JOIN m ON m.store_id = s.store_id
