-- Store-to-arm table per experiment without doubly assigned or unknown stores.
WITH s AS (SELECT promo_name, min(start_date) AS st, max(end_date) AS en FROM store_promotions GROUP BY 1),
one AS (
  SELECT promo_name, store_id, min(variant) AS variant FROM store_promotions
  WHERE store_id IN (SELECT store_id FROM stores) GROUP BY 1, 2 HAVING count(DISTINCT variant) = 1)
SELECT one.promo_name, one.store_id, one.variant, s.st AS start_date, s.en AS end_date
FROM one JOIN s USING (promo_name)
