-- Non-null count, distinct values, most frequent value and its frequency per text column.
WITH v AS (
  SELECT 'transactions' AS table_name, 'store_id' AS column_name, store_id AS value FROM transactions
  UNION ALL SELECT 'transactions', 'payment_method', payment_method FROM transactions
  UNION ALL SELECT 'transactions', 'status', status FROM transactions
  UNION ALL SELECT 'stores', 'country', country FROM stores
  UNION ALL SELECT 'stores', 'format', format FROM stores
  UNION ALL SELECT 'stores', 'region', region FROM stores
  UNION ALL SELECT 'products', 'category', category FROM products
  UNION ALL SELECT 'products', 'brand', brand FROM products
  UNION ALL SELECT 'products', 'vendor_id', vendor_id FROM products),
c AS (SELECT table_name, column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value COLLATE "binary") AS rk FROM c)
SELECT table_name, column_name, sum(n) AS count, count(*) AS distinct_count,
       max(value) FILTER (WHERE rk = 1) AS top, max(n) FILTER (WHERE rk = 1) AS freq
FROM r GROUP BY 1, 2
