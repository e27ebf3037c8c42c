-- Pairs of one store's assignment rows whose closed date intervals intersect, earlier row first.
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY start_date NULLS FIRST, end_date NULLS FIRST,
                               promo_name NULLS FIRST, variant NULLS FIRST, promo_type NULLS FIRST) AS rn
  FROM store_promotions)
SELECT a.store_id, a.promo_name AS promo_a, a.variant AS variant_a, a.start_date AS start_a, a.end_date AS end_a,
       b.promo_name AS promo_b, b.variant AS variant_b, b.start_date AS start_b, b.end_date AS end_b,
       a.promo_name = b.promo_name AS same_experiment
FROM n a JOIN n b ON a.store_id = b.store_id AND a.rn < b.rn
  AND a.start_date <= b.end_date AND b.start_date <= a.end_date
