-- Stores, dates and duration per experiment, type and arm.
SELECT promo_name, promo_type, variant, count(DISTINCT store_id) AS stores, min(start_date) AS start_date,
       max(end_date) AS end_date, (max(end_date) - min(start_date) + 1)::INTEGER AS duration_days
FROM store_promotions GROUP BY 1, 2, 3
