-- Active loyal customers per cohort and month offset (valid tickets), with retention.
WITH l AS (
  SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS m
  FROM transactions
  WHERE status = 'COMPLETED' AND total_amount > 0 AND coalesce(loyalty_card, false)
    AND customer_id IS NOT NULL AND trim(customer_id) <> ''),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cm FROM l),
o AS (SELECT cm, ((year(m) - year(cm)) * 12 + month(m) - month(cm))::INTEGER AS k, count(*) AS act FROM c GROUP BY 1, 2)
SELECT strftime(cm, '%Y-%m') AS cohort, k AS offset, act AS active,
       max(act) FILTER (WHERE k = 0) OVER (PARTITION BY cm) AS cohort_size,
       floor(100.0 * act / max(act) FILTER (WHERE k = 0) OVER (PARTITION BY cm) * 10 + 0.5) / 10 + 0.0 AS retention_pct
FROM o
