-- Share of each monthly loyal cohort buying again the next month.
WITH c0 AS (SELECT max(transaction_date) AS cutoff FROM transactions WHERE status = 'COMPLETED'),
l AS (
  SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS m FROM transactions
  WHERE status = 'COMPLETED' AND coalesce(loyalty_card, false) AND customer_id IS NOT NULL AND trim(customer_id) <> ''),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cm FROM l),
s AS (
  SELECT cm AS cohort_month, count(*) FILTER (WHERE m = cm) AS cohort_size,
         count(*) FILTER (WHERE m = (cm + INTERVAL 1 MONTH)::DATE) AS retained
  FROM c GROUP BY 1),
r AS (SELECT s.*, CASE WHEN (cohort_month + INTERVAL 1 MONTH)::DATE <= c0.cutoff THEN 100.0 * retained / cohort_size END AS m1_pct FROM s, c0)
SELECT cohort_month, cohort_size, retained, m1_pct,
       CASE WHEN m1_pct IS NULL THEN NULL WHEN m1_pct >= 40 THEN 'META' WHEN m1_pct < 30 THEN 'ALERTA' ELSE 'VIGILAR' END AS status
FROM r
