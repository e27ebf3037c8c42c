-- Mean store GMV and tickets per experiment arm over completed sales before the start.
WITH s AS (SELECT promo_name, min(start_date) AS st FROM store_promotions GROUP BY 1),
a AS (SELECT DISTINCT promo_name, variant, store_id FROM store_promotions),
pre AS (
  SELECT x.promo_name, x.store_id, sum(t.total_amount) AS gmv, count(*) AS tickets
  FROM (SELECT DISTINCT promo_name, store_id FROM store_promotions) x
  JOIN s ON s.promo_name = x.promo_name
  JOIN transactions t ON t.store_id = x.store_id AND t.status = 'COMPLETED' AND t.transaction_date < s.st
  GROUP BY 1, 2)
SELECT a.promo_name, a.variant, count(*) AS stores, avg(coalesce(pre.gmv, 0)::DOUBLE) AS mean_gmv,
       avg(coalesce(pre.tickets, 0)::DOUBLE) AS mean_tickets
FROM a LEFT JOIN pre ON pre.promo_name = a.promo_name AND pre.store_id = a.store_id
GROUP BY 1, 2
