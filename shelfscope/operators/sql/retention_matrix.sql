-- Cohort retention in wide form, offsets 0 to 6, zero-filled.
WITH l AS (
  SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS m FROM transactions
  WHERE status = 'COMPLETED' AND total_amount > 0 AND coalesce(loyalty_card, false) AND customer_id IS NOT NULL AND trim(customer_id) <> ''),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cm FROM l),
o AS (SELECT cm, (year(m) - year(cm)) * 12 + month(m) - month(cm) AS k, count(*) AS act FROM c GROUP BY 1, 2),
r AS (SELECT cm, k, floor(100.0 * act / max(act) FILTER (WHERE k = 0) OVER (PARTITION BY cm) * 10 + 0.5) / 10 + 0.0 AS p FROM o)
SELECT strftime(cm, '%Y-%m') AS cohort,
       coalesce(max(p) FILTER (WHERE k = 0), 0.0) AS m0, coalesce(max(p) FILTER (WHERE k = 1), 0.0) AS m1,
       coalesce(max(p) FILTER (WHERE k = 2), 0.0) AS m2, coalesce(max(p) FILTER (WHERE k = 3), 0.0) AS m3,
       coalesce(max(p) FILTER (WHERE k = 4), 0.0) AS m4, coalesce(max(p) FILTER (WHERE k = 5), 0.0) AS m5,
       coalesce(max(p) FILTER (WHERE k = 6), 0.0) AS m6
FROM r GROUP BY cm
