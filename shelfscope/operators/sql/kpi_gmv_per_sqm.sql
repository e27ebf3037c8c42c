-- Monthly valid GMV per square metre per known store, against the same month a year before.
WITH m AS (
  SELECT t.store_id, date_trunc('month', t.transaction_date)::DATE AS month, sum(t.total_amount) AS gmv, any_value(s.size_sqm) AS size_sqm
  FROM transactions t JOIN stores s ON s.store_id = t.store_id
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0 GROUP BY 1, 2),
v AS (SELECT *, gmv::DOUBLE / nullif(size_sqm, 0)::DOUBLE AS gmv_per_sqm FROM m)
SELECT a.store_id, a.month, a.gmv, a.size_sqm, a.gmv_per_sqm, b.gmv_per_sqm AS prev_year,
       100.0 * (a.gmv_per_sqm - b.gmv_per_sqm) / nullif(b.gmv_per_sqm, 0) AS yoy_pct,
       100.0 * (a.gmv_per_sqm - b.gmv_per_sqm) / nullif(b.gmv_per_sqm, 0) >= 5 AS on_target
FROM v a LEFT JOIN v b ON b.store_id = a.store_id AND b.month = (a.month - INTERVAL 12 MONTH)::DATE
