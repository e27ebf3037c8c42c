-- Category revenue with share, running share and the 80% core set.
WITH r AS (
  SELECT p.category, sum(i.quantity * i.unit_price) AS revenue
  FROM transaction_items i JOIN transactions t ON t.transaction_id = i.transaction_id
  LEFT JOIN products p ON p.item_id = i.item_id
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0 GROUP BY 1),
o AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, category NULLS FIRST) AS position,
         100.0 * revenue::DOUBLE / sum(revenue) OVER ()::DOUBLE AS share_pct,
         100.0 * sum(revenue) OVER (ORDER BY revenue DESC, category NULLS FIRST ROWS UNBOUNDED PRECEDING)::DOUBLE / sum(revenue) OVER ()::DOUBLE AS running_pct
  FROM r)
SELECT position, category, revenue, share_pct, running_pct, running_pct <= 80 AS in_core,
       running_pct > 80 AND coalesce(lag(running_pct) OVER (ORDER BY position), 0) <= 80 AS crosses_cut
FROM o
