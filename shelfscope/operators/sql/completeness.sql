-- Missing values (NULL, or blank text) per column of tickets and lines.
WITH t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE transaction_id IS NULL OR trim(transaction_id) = '') AS transaction_id,
         count(*) FILTER (WHERE transaction_date IS NULL) AS transaction_date,
         count(*) FILTER (WHERE store_id IS NULL OR trim(store_id) = '') AS store_id,
         count(*) FILTER (WHERE customer_id IS NULL OR trim(customer_id) = '') AS customer_id,
         count(*) FILTER (WHERE loyalty_card IS NULL) AS loyalty_card,
         count(*) FILTER (WHERE payment_method IS NULL OR trim(payment_method) = '') AS payment_method,
         count(*) FILTER (WHERE total_amount IS NULL) AS total_amount,
         count(*) FILTER (WHERE status IS NULL OR trim(status) = '') AS status
  FROM transactions),
i AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE transaction_item_id IS NULL OR trim(transaction_item_id) = '') AS transaction_item_id,
         count(*) FILTER (WHERE transaction_id IS NULL OR trim(transaction_id) = '') AS transaction_id,
         count(*) FILTER (WHERE item_id IS NULL OR trim(item_id) = '') AS item_id,
         count(*) FILTER (WHERE quantity IS NULL) AS quantity,
         count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
         count(*) FILTER (WHERE was_on_promo IS NULL) AS was_on_promo
  FROM transaction_items),
u AS (
  UNPIVOT (SELECT 'transactions' AS table_name, * FROM t) ON COLUMNS(* EXCLUDE (table_name, n)) INTO NAME column_name VALUE missing
  UNION ALL
  UNPIVOT (SELECT 'transaction_items' AS table_name, * FROM i) ON COLUMNS(* EXCLUDE (table_name, n)) INTO NAME column_name VALUE missing)
SELECT table_name, column_name, n AS rows, missing, n - missing AS present,
       floor(100.0 * missing / n * 100 + 0.5) / 100 + 0.0 AS missing_pct,
       100 - (floor(100.0 * missing / n * 100 + 0.5) / 100 + 0.0) AS present_pct
FROM u
