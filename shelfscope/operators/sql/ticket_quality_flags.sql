-- Quality rules broken by each ticket.
WITH t AS (
  SELECT t.*, s.store_id AS known, s.opening_date,
         row_number() OVER (PARTITION BY t.transaction_id ORDER BY t.transaction_date, t.store_id, t.total_amount, t.status) AS rn
  FROM transactions t LEFT JOIN stores s ON s.store_id = t.store_id),
r AS (
  SELECT transaction_id,
         concat_ws(',',
           CASE WHEN rn > 1 THEN 'DUP_KEY' END,
           CASE WHEN status = 'COMPLETED' AND total_amount <= 0 THEN 'BAD_AMOUNT' END,
           CASE WHEN known IS NULL THEN 'ORPHAN_STORE' END,
           CASE WHEN transaction_date < opening_date THEN 'PRE_OPENING' END,
           CASE WHEN (loyalty_card = true AND (customer_id IS NULL OR trim(customer_id) = ''))
                  OR (loyalty_card = false AND customer_id IS NOT NULL AND trim(customer_id) <> '') THEN 'LOYALTY_CONFLICT' END
         ) AS reasons
  FROM t)
SELECT transaction_id, reasons, reasons <> '' AS exclude FROM r
