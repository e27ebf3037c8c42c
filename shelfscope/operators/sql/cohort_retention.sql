-- Loyal retention and mean-of-customer-means ticket by cohort at offsets 0, 1, 2, 3 and 6.
WITH l AS (
  SELECT customer_id, date_trunc('month', transaction_date)::DATE AS m,
         -- the mean in millionths, rounded half up, in integers
         ((sum(total_amount) * 100)::HUGEINT * 20000 + count(*)) // (2 * count(*)) AS a
  FROM transactions
  WHERE status = 'COMPLETED' AND coalesce(loyalty_card, false) AND customer_id IS NOT NULL AND trim(customer_id) <> ''
  GROUP BY 1, 2),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cm FROM l),
o AS (SELECT cm, (year(m) - year(cm)) * 12 + month(m) - month(cm) AS k, count(*) AS act, 
         -- the mean in cents, rounded half up
         (2 * sum(a)::HUGEINT + 10000 * count(*)) // (20000 * count(*)) AS t FROM c GROUP BY 1, 2),
w AS (
  SELECT cm, max(act) FILTER (WHERE k = 0) AS size,
         max(act) FILTER (WHERE k = 0) AS a0, max(act) FILTER (WHERE k = 1) AS a1, max(act) FILTER (WHERE k = 2) AS a2,
         max(act) FILTER (WHERE k = 3) AS a3, max(act) FILTER (WHERE k = 6) AS a6,
         max(t) FILTER (WHERE k = 0) AS t0, max(t) FILTER (WHERE k = 1) AS t1, max(t) FILTER (WHERE k = 2) AS t2,
         max(t) FILTER (WHERE k = 3) AS t3, max(t) FILTER (WHERE k = 6) AS t6
  FROM o GROUP BY cm)
SELECT strftime(cm, '%Y-%m') AS cohort, size AS cohort_size,
       floor(100.0 * a0 / size * 10 + 0.5) / 10 + 0.0 AS ret_m0, floor(100.0 * a1 / size * 10 + 0.5) / 10 + 0.0 AS ret_m1,
       floor(100.0 * a2 / size * 10 + 0.5) / 10 + 0.0 AS ret_m2, floor(100.0 * a3 / size * 10 + 0.5) / 10 + 0.0 AS ret_m3,
       floor(100.0 * a6 / size * 10 + 0.5) / 10 + 0.0 AS ret_m6,
       t0 / 100.0 AS ticket_m0, t1 / 100.0 AS ticket_m1,
       t2 / 100.0 AS ticket_m2, t3 / 100.0 AS ticket_m3,
       t6 / 100.0 AS ticket_m6
FROM w
