-- Mean store GMV per ISO week and arm during each experiment.
WITH s AS (SELECT promo_name, min(start_date) AS st, max(end_date) AS en FROM store_promotions GROUP BY 1),
arms AS (
  SELECT promo_name, store_id, min(variant) AS variant FROM store_promotions
  WHERE store_id IN (SELECT store_id FROM stores) GROUP BY 1, 2 HAVING count(DISTINCT variant) = 1),
r AS (
  SELECT a.promo_name, a.store_id, a.variant, strftime(t.transaction_date, '%G-W%V') AS iso_week, sum(t.total_amount)::DOUBLE AS gmv
  FROM arms a JOIN s USING (promo_name)
  JOIN transactions t ON t.store_id = a.store_id AND t.transaction_date BETWEEN s.st AND s.en
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0 GROUP BY 1, 2, 3, 4)
SELECT promo_name, iso_week, variant, count(*) AS stores, avg(gmv) AS mean_gmv FROM r GROUP BY 1, 2, 3
