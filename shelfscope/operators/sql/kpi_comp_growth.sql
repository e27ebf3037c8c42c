-- Monthly same-store growth on the same month a year before, stores at least 13 months old.
WITH m AS (
  SELECT t.store_id, date_trunc('month', t.transaction_date)::DATE AS month, sum(t.total_amount) AS gmv
  FROM transactions t WHERE t.status = 'COMPLETED' AND t.total_amount > 0 GROUP BY 1, 2),
j AS (
  SELECT a.store_id, a.month, a.gmv, b.gmv AS gmv_prev, 100.0 * (a.gmv - b.gmv)::DOUBLE / b.gmv::DOUBLE AS g
  FROM m a JOIN m b ON b.store_id = a.store_id AND b.month = (a.month - INTERVAL 12 MONTH)::DATE
  JOIN stores s ON s.store_id = a.store_id
  WHERE s.opening_date <= (a.month - INTERVAL 13 MONTH)::DATE AND a.gmv > 0 AND b.gmv > 0)
SELECT store_id, month, gmv, gmv_prev, g AS growth_pct,
       CASE WHEN g >= 5 THEN 'META' WHEN g < 2 THEN 'ALERTA' ELSE 'VIGILAR' END AS status
FROM j
