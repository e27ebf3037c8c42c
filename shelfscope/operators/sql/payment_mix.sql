-- Mean ticket, ticket count and share of tickets per payment method.
WITH p AS (
  SELECT payment_method, count(*) AS tickets, avg(total_amount)::DOUBLE AS a
  FROM transactions
  WHERE status = 'COMPLETED' AND total_amount > 0 AND payment_method IS NOT NULL
  GROUP BY payment_method)
SELECT payment_method, tickets,
       floor(a * 100 + 0.5) / 100 + 0.0 AS avg_ticket,
       floor(100.0 * tickets / sum(tickets) OVER () * 10 + 0.5) / 10 + 0.0 AS share_pct
FROM p
