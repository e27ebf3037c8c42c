-- Tickets dated before their store opened, per store.
SELECT s.store_id, s.store_name, s.opening_date, count(*) AS tickets, min(t.transaction_date) AS first_date,
       max(t.transaction_date) AS last_date, (s.opening_date - min(t.transaction_date))::INTEGER AS days_early
FROM transactions t JOIN stores s ON s.store_id = t.store_id
WHERE t.transaction_date < s.opening_date
GROUP BY s.store_id, s.store_name, s.opening_date
