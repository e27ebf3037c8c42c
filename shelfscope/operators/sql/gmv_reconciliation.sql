-- Store-day GMV under each rival definition, with differences.
WITH l AS (SELECT transaction_id, sum(quantity * unit_price) AS s FROM transaction_items GROUP BY 1),
g AS (
  SELECT t.store_id, t.transaction_date,
         coalesce(sum(t.total_amount) FILTER (WHERE t.status = 'COMPLETED' AND t.total_amount > 0), 0) AS gmv_canonical,
         coalesce(sum(t.total_amount) FILTER (WHERE t.total_amount > 0), 0) AS gmv_with_returns,
         coalesce(sum(l.s) FILTER (WHERE t.status = 'COMPLETED' AND t.total_amount > 0), 0) AS gmv_lines,
         coalesce(sum(t.total_amount), 0) AS gmv_raw
  FROM transactions t LEFT JOIN l ON l.transaction_id = t.transaction_id GROUP BY 1, 2)
SELECT *, gmv_lines - gmv_canonical AS diff_lines, gmv_with_returns - gmv_canonical AS diff_returns FROM g
