-- Valid tickets with store attributes; tickets of unknown stores kept.
SELECT t.transaction_id, t.transaction_date, t.store_id,
       CASE WHEN trim(t.customer_id) <> '' THEN t.customer_id END AS customer_id,
       t.loyalty_card, t.payment_method, t.total_amount, t.status,
       s.store_name, s.country, s.city, s.format, s.size_sqm, s.region
FROM transactions t LEFT JOIN stores s ON s.store_id = t.store_id
WHERE t.status = 'COMPLETED' AND t.total_amount > 0
