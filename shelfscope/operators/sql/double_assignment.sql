-- Assignment rows of stores placed in more than one arm of the same experiment.
WITH d AS (SELECT store_id, promo_name, count(DISTINCT variant) AS n FROM store_promotions GROUP BY 1, 2 HAVING count(DISTINCT variant) > 1)
SELECT p.store_id, p.promo_name, p.variant, p.start_date, p.end_date, p.promo_type, d.n AS n_variants
FROM store_promotions p JOIN d ON d.store_id = p.store_id AND d.promo_name = p.promo_name
