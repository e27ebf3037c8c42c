-- Store-days whose completed tickets fall under 20% of the trailing 30-day mean.
WITH b AS (SELECT min(transaction_date) AS f, max(transaction_date) AS l FROM transactions WHERE status = 'COMPLETED'),
g AS (
  SELECT s.store_id, CAST(x.day AS DATE) AS day FROM stores s, b,
  LATERAL (SELECT unnest(generate_series(greatest(b.f, s.opening_date), b.l, INTERVAL 1 DAY)) AS day) x),
n AS (SELECT store_id, transaction_date AS day, count(*) AS k FROM transactions WHERE status = 'COMPLETED' GROUP BY 1, 2),
f AS (SELECT g.store_id, g.day, coalesce(n.k, 0) AS tickets FROM g LEFT JOIN n USING (store_id, day)),
w AS (
  SELECT *, count(*) OVER tr AS c, avg(tickets::DOUBLE) OVER tr AS m FROM f
  WINDOW tr AS (PARTITION BY store_id ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT store_id, day, tickets, m AS baseline FROM w WHERE c >= 30 AND tickets < 0.2 * m
