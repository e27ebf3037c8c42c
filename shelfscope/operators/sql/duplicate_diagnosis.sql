-- Merge-or-keep decision for repeated (ticket, item) lines.
WITH d AS (
  SELECT i.*, count(*) OVER (PARTITION BY transaction_id, item_id) AS g,
         count(*) OVER (PARTITION BY transaction_id, item_id, quantity, unit_price, was_on_promo) AS tw
  FROM transaction_items i),
s AS (
  SELECT count(*) AS rows_involved, count(DISTINCT (transaction_id, item_id)) AS pairs,
         count(*) FILTER (WHERE tw > 1) AS identical_rows
  FROM d WHERE g > 1)
SELECT rows_involved - pairs AS surplus_rows, rows_involved, identical_rows,
       floor(100.0 * identical_rows / nullif(rows_involved, 0) * 10 + 0.5) / 10 + 0.0 AS identical_pct,
       CASE WHEN rows_involved = 0 THEN 'OK'
            WHEN floor(100.0 * identical_rows / rows_involved * 10 + 0.5) / 10 >= 95 THEN 'AGREGAR'
            ELSE 'MANTENER' END AS decision
FROM s
