-- Mean of the cohorts' rounded mean tickets per offset, and change from offset 0.
WITH l AS (
  SELECT customer_id, date_trunc('month', transaction_date)::DATE AS m, total_amount FROM transactions
  WHERE status = 'COMPLETED' AND total_amount > 0 AND coalesce(loyalty_card, false) AND customer_id IS NOT NULL AND trim(customer_id) <> ''),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cm FROM l),
t AS (
  SELECT cm, ((year(m) - year(cm)) * 12 + month(m) - month(cm))::INTEGER AS k,
         floor(avg(total_amount)::DOUBLE * 100 + 0.5) / 100 + 0.0 AS a
  FROM c GROUP BY 1, 2),
s AS (SELECT k, count(*) AS cohorts, avg(a) AS mean_ticket FROM t WHERE k BETWEEN 0 AND 6 GROUP BY k)
SELECT k AS offset, cohorts, mean_ticket,
       100.0 * (mean_ticket - max(mean_ticket) FILTER (WHERE k = 0) OVER ()) / max(mean_ticket) FILTER (WHERE k = 0) OVER () AS change_pct
FROM s
