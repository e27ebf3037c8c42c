-- Quality rules broken by each ticket line.
WITH i AS (
  SELECT i.*, p.item_id AS known, p.cost,
         row_number() OVER (PARTITION BY i.transaction_id, i.item_id ORDER BY i.transaction_item_id) AS rn
  FROM transaction_items i LEFT JOIN products p ON p.item_id = i.item_id),
r AS (
  SELECT transaction_item_id,
         concat_ws(',',
           CASE WHEN rn > 1 THEN 'DUP_PAIR' END,
           CASE WHEN unit_price = 0 AND NOT coalesce(was_on_promo, false) THEN 'ZERO_PRICE' END,
           CASE WHEN unit_price < 0 THEN 'NEG_PRICE' END,
           CASE WHEN quantity <= 0 THEN 'BAD_QTY' END,
           CASE WHEN known IS NULL THEN 'ORPHAN_ITEM' END,
           CASE WHEN cost <= 0 THEN 'BAD_COST' END) AS reasons
  FROM i)
SELECT transaction_item_id, reasons, reasons <> '' AS exclude FROM r
