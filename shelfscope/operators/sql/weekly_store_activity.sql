-- Weekly completed tickets of the 20 stores with most active days, zero-filled over weeks with any sale.
WITH c AS (SELECT store_id, transaction_date, strftime(transaction_date, '%G-W%V') AS w FROM transactions WHERE status = 'COMPLETED'),
top AS (
  SELECT store_id FROM (
    SELECT store_id, row_number() OVER (ORDER BY count(DISTINCT transaction_date) DESC, store_id) AS rk FROM c GROUP BY store_id)
  WHERE rk <= 20),
weeks AS (SELECT DISTINCT w FROM c),
n AS (SELECT store_id, w, count(*) AS k FROM c GROUP BY 1, 2)
SELECT top.store_id, weeks.w AS iso_week, coalesce(n.k, 0) AS tickets
FROM top CROSS JOIN weeks LEFT JOIN n ON n.store_id = top.store_id AND n.w = weeks.w
