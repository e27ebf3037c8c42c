-- Tickets whose loyalty card flag and customer id disagree, by case.
WITH t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE loyalty_card = true AND (customer_id IS NULL OR trim(customer_id) = '')) AS a,
         count(*) FILTER (WHERE loyalty_card = false AND customer_id IS NOT NULL AND trim(customer_id) <> '') AS b
  FROM transactions)
SELECT 'A' AS case_name, a AS tickets, floor(100.0 * a / n * 10000 + 0.5) / 10000 + 0.0 AS pct FROM t
UNION ALL
SELECT 'B', b, floor(100.0 * b / n * 10000 + 0.5) / 10000 + 0.0 FROM t
