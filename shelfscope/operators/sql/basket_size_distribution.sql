-- Exact histograms of lines and units per valid ticket, per format and month, with each bin's share.
WITH per_ticket AS (
  SELECT transaction_id, count(*) AS n_lines, sum(quantity) AS n_units FROM transaction_items GROUP BY 1),
fmt AS (SELECT store_id, min(format) AS format FROM stores GROUP BY 1),
t AS (
  SELECT f.format, date_trunc('month', h.transaction_date)::DATE AS month,
         coalesce(p.n_lines, 0) AS n_lines, coalesce(p.n_units, 0) AS n_units
  FROM transactions h LEFT JOIN per_ticket p ON p.transaction_id = h.transaction_id
  LEFT JOIN fmt f ON f.store_id = h.store_id
  WHERE h.status = 'COMPLETED' AND h.total_amount > 0),
long AS (
  SELECT format, month, 'lines' AS measure, n_lines::BIGINT AS value FROM t
  UNION ALL SELECT format, month, 'units' AS measure, n_units::BIGINT AS value FROM t),
bins AS (SELECT format, month, measure, value, count(*) AS tickets FROM long GROUP BY ALL)
SELECT *, 100.0 * tickets / sum(tickets) OVER (PARTITION BY format, month, measure) AS share_pct FROM bins
