-- Tickets and mean ticket over tickets per loyal cohort and month offset (valid tickets).
WITH l AS (
  SELECT customer_id, date_trunc('month', transaction_date)::DATE AS m, total_amount
  FROM transactions
  WHERE status = 'COMPLETED' AND total_amount > 0 AND coalesce(loyalty_card, false)
    AND customer_id IS NOT NULL AND trim(customer_id) <> ''),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cm FROM l)
SELECT strftime(cm, '%Y-%m') AS cohort, ((year(m) - year(cm)) * 12 + month(m) - month(cm))::INTEGER AS offset,
       count(*) AS tickets, floor(avg(total_amount)::DOUBLE * 100 + 0.5) / 100 + 0.0 AS avg_ticket
FROM c GROUP BY 1, 2
