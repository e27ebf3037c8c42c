-- Frequency of each value of selected categorical columns.
WITH v AS (
  SELECT 'transactions' AS table_name, 'payment_method' AS column_name, payment_method AS value FROM transactions
  UNION ALL SELECT 'transactions', 'status', status FROM transactions
  UNION ALL SELECT 'stores', 'format', format FROM stores
  UNION ALL SELECT 'stores', 'country', country FROM stores
  UNION ALL SELECT 'vendor_master', 'tier', tier FROM vendor_master),
c AS (SELECT table_name, column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT table_name, column_name, value, n,
       floor(100.0 * n / sum(n) OVER (PARTITION BY table_name, column_name) * 100 + 0.5) / 100 + 0.0 AS pct
FROM c
