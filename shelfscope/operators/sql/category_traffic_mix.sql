-- Share of lines against share of revenue, and mean unit price, per category.
WITH r AS (
  SELECT p.category, count(*) AS lines, sum(i.quantity * i.unit_price) AS revenue, avg(i.unit_price::DOUBLE) AS avg_unit_price
  FROM transaction_items i JOIN transactions t ON t.transaction_id = i.transaction_id
  JOIN products p ON p.item_id = i.item_id
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0 GROUP BY 1)
SELECT category, lines, revenue, 100.0 * lines / sum(lines) OVER () AS line_share_pct,
       100.0 * revenue::DOUBLE / sum(revenue) OVER ()::DOUBLE AS revenue_share_pct, avg_unit_price
FROM r
