-- The three highest and three lowest weeks of chain-wide GMV.
WITH v AS (
  SELECT strftime(t.transaction_date, '%G-W%V') AS iso_week, t.transaction_date, t.total_amount
  FROM transactions t JOIN stores s ON s.store_id = t.store_id
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0),
w AS (SELECT iso_week, sum(total_amount) AS gmv, count(DISTINCT transaction_date) AS days_in_week FROM v GROUP BY 1),
r AS (
  SELECT *, row_number() OVER (ORDER BY gmv DESC, iso_week) AS hi,
            row_number() OVER (ORDER BY gmv ASC, iso_week) AS lo
  FROM w)
SELECT 'PEAK' AS kind, hi AS position, iso_week, gmv, days_in_week FROM r WHERE hi <= 3
UNION ALL
SELECT 'TROUGH' AS kind, lo AS position, iso_week, gmv, days_in_week FROM r WHERE lo <= 3
