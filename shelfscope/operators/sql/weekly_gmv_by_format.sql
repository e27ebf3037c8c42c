-- GMV and tickets per ISO week and store format, with the week's count of sale days.
WITH v AS (
  SELECT strftime(t.transaction_date, '%G-W%V') AS iso_week, s.format, t.transaction_date, t.total_amount
  FROM transactions t JOIN stores s ON s.store_id = t.store_id
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0),
d AS (SELECT iso_week, count(DISTINCT transaction_date) AS days_in_week FROM v GROUP BY iso_week)
SELECT v.iso_week, v.format, sum(v.total_amount) AS gmv, count(*) AS tickets, d.days_in_week
FROM v JOIN d USING (iso_week)
GROUP BY v.iso_week, v.format, d.days_in_week
