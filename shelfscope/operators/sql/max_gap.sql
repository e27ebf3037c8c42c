-- Longest run of days without completed sales per store, with the earliest such run.
WITH d AS (SELECT store_id, transaction_date AS d FROM transactions WHERE status = 'COMPLETED' GROUP BY 1, 2),
g AS (SELECT store_id, d, lag(d) OVER (PARTITION BY store_id ORDER BY d) AS p FROM d),
s AS (SELECT store_id, count(*) AS active_days, coalesce(max(d - p - 1), 0) AS m FROM g GROUP BY 1),
b AS (SELECT g.store_id, min(g.p) AS p FROM g JOIN s ON s.store_id = g.store_id AND g.d - g.p - 1 = s.m AND s.m > 0 GROUP BY 1)
SELECT s.store_id, s.active_days, s.m::INTEGER AS max_gap_days,
       (b.p + 1) AS gap_start, (b.p + s.m::INTEGER) AS gap_end
FROM s LEFT JOIN b ON b.store_id = s.store_id
