-- Per format, the 75th percentile of store GMV per square metre in the first full quarter of data.
WITH f AS (SELECT min(transaction_date) AS d FROM transactions WHERE status = 'COMPLETED' AND total_amount > 0),
q AS (SELECT CASE WHEN d = date_trunc('quarter', d)::DATE THEN d ELSE (date_trunc('quarter', d) + INTERVAL 3 MONTH)::DATE END AS qs FROM f),
w AS (SELECT qs, (qs + INTERVAL 3 MONTH)::DATE - 1 AS qe FROM q),
g AS (
  SELECT t.store_id, sum(t.total_amount) AS gmv FROM transactions t, w
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0 AND t.transaction_date BETWEEN w.qs AND w.qe GROUP BY 1)
SELECT s.format, count(*) AS stores, quantile_cont(coalesce(g.gmv, 0)::DOUBLE / s.size_sqm, 0.75) AS p75_target
FROM stores s LEFT JOIN g ON g.store_id = s.store_id WHERE s.size_sqm > 0 GROUP BY 1
