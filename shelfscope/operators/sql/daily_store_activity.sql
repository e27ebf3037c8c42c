-- Completed tickets per store-day with the data set's first day, last day, span and active stores.
WITH d AS (SELECT store_id, transaction_date, count(*) AS tickets FROM transactions WHERE status = 'COMPLETED' GROUP BY 1, 2),
s AS (SELECT min(transaction_date) AS f, max(transaction_date) AS l, count(DISTINCT store_id) AS a FROM d)
SELECT d.store_id, d.transaction_date, d.tickets, s.f AS first_day, s.l AS last_day, (s.l - s.f + 1)::INTEGER AS span_days,
       s.a AS active_stores
FROM d CROSS JOIN s
