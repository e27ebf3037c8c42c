-- Format counts, mean floor area and recently opened stores per experiment arm.
WITH s AS (SELECT promo_name, min(start_date) AS st FROM store_promotions GROUP BY 1),
arms AS (
  SELECT promo_name, store_id, min(variant) AS variant FROM store_promotions
  WHERE store_id IN (SELECT store_id FROM stores) GROUP BY 1, 2 HAVING count(DISTINCT variant) = 1)
SELECT a.promo_name, a.variant, count(*) AS stores,
       count(*) FILTER (WHERE st.format = 'HIPERMERCADO') AS n_hiper, count(*) FILTER (WHERE st.format = 'SUPERMERCADO') AS n_super,
       count(*) FILTER (WHERE st.format = 'DESCUENTO') AS n_descuento, count(*) FILTER (WHERE st.format = 'EXPRESS') AS n_express,
       avg(st.size_sqm::DOUBLE) AS mean_size_sqm,
       count(*) FILTER (WHERE st.opening_date > s.st - 365) AS stores_opened_late
FROM arms a JOIN s USING (promo_name) JOIN stores st ON st.store_id = a.store_id
GROUP BY 1, 2
