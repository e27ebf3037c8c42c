-- Share of tickets with a loyalty card per store and month, with the change on the month before.
WITH m AS (
  SELECT store_id, date_trunc('month', transaction_date)::DATE AS month, count(*) AS tickets,
         count(*) FILTER (WHERE loyalty_card = true) AS card_tickets
  FROM transactions GROUP BY 1, 2),
p AS (SELECT *, 100.0 * card_tickets / tickets AS penetration_pct FROM m)
SELECT a.store_id, a.month, a.tickets, a.card_tickets, a.penetration_pct, a.penetration_pct >= 45 AS on_target,
       a.penetration_pct - b.penetration_pct AS change_pts
FROM p a LEFT JOIN p b ON b.store_id = a.store_id AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
