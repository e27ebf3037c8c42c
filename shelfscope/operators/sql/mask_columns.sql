-- Tickets with customer id and payment method redacted unless usr_001 is a data steward.
WITH s AS (SELECT coalesce(bool_or(user_name = 'usr_001' AND role = 'data_steward'), false) AS steward FROM access_grants)
SELECT transaction_id, transaction_date, store_id,
       CASE WHEN customer_id IS NOT NULL AND NOT steward THEN 'REDACTED' ELSE customer_id END AS customer_id,
       CASE WHEN payment_method IS NOT NULL AND NOT steward THEN 'REDACTED' ELSE payment_method END AS payment_method,
       total_amount, status
FROM transactions, s
