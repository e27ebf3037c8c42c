-- Store-week GMV of arm stores during each experiment, with days of the week inside the window.
WITH s AS (SELECT promo_name, min(start_date) AS st, max(end_date) AS en FROM store_promotions GROUP BY 1),
arms AS (
  SELECT promo_name, store_id, min(variant) AS variant FROM store_promotions
  WHERE store_id IN (SELECT store_id FROM stores) GROUP BY 1, 2 HAVING count(DISTINCT variant) = 1),
r AS (
  SELECT a.promo_name, a.store_id, a.variant, strftime(t.transaction_date, '%G-W%V') AS iso_week, s.st, s.en,
         sum(t.total_amount) AS gmv, count(*) AS tickets, min(t.transaction_date) AS d0
  FROM arms a JOIN s USING (promo_name)
  JOIN transactions t ON t.store_id = a.store_id AND t.transaction_date BETWEEN s.st AND s.en
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0
  GROUP BY 1, 2, 3, 4, 5, 6),
m AS (SELECT *, (d0 - (isodow(d0) - 1)::INTEGER) AS monday FROM r)
SELECT promo_name, store_id, variant, iso_week, gmv, tickets, gmv::DOUBLE / tickets AS avg_ticket,
       (least(monday + 6, en) - greatest(monday, st) + 1)::INTEGER AS days_in_week
FROM m
