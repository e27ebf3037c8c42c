-- Tickets with customer ids replaced by a salted SHA-256 digest.
SELECT transaction_id, transaction_date, store_id,
       CASE WHEN trim(customer_id) <> '' THEN sha256('retail-salt-01' || customer_id) END AS customer_id,
       loyalty_card, payment_method, total_amount, status
FROM transactions
