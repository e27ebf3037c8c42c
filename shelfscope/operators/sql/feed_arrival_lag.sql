-- Per store of the landing feed: load lag of rows, and first arrival and later status changes of new tickets.
WITH timed AS (
  SELECT *, (epoch_us(_loaded_at) - epoch_us(sold_at)) / 3600000000.0 AS lag
  FROM ticket_feed WHERE sold_at IS NOT NULL AND _loaded_at IS NOT NULL),
row_level AS (
  SELECT store_id, count(*) AS rows, count(*) FILTER (WHERE lag <= 2) AS rows_on_time,
         count(*) FILTER (WHERE lag <= 48) AS rows_in_lookback, max(lag) AS max_lag_hours
  FROM timed GROUP BY store_id),
fresh AS (
  SELECT * FROM timed WHERE transaction_id IS NOT NULL
    AND transaction_id NOT IN (SELECT transaction_id FROM transactions WHERE transaction_id IS NOT NULL)),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _loaded_at NULLS FIRST, _source_file NULLS FIRST,
                                 sold_at NULLS FIRST, store_id NULLS FIRST, status NULLS FIRST) AS rn
    FROM fresh) WHERE rn = 1),
changes AS (
  SELECT f.transaction_id, min(r._loaded_at) AS changed_at
  FROM firsts f JOIN fresh r ON r.transaction_id = f.transaction_id AND r.status IS DISTINCT FROM f.status
  GROUP BY 1),
ticket_level AS (
  SELECT f.store_id, count(*) AS new_tickets, count(*) FILTER (WHERE f.lag <= 2) AS first_on_time,
         count(c.changed_at) AS status_changes,
         count(*) FILTER (WHERE (epoch_us(c.changed_at) - epoch_us(f.sold_at)) / 3600000000.0 > 48) AS changes_after_lookback
  FROM firsts f LEFT JOIN changes c ON c.transaction_id = f.transaction_id GROUP BY f.store_id)
SELECT r.store_id, r.rows, r.rows_on_time, r.rows_in_lookback, r.max_lag_hours,
       coalesce(t.new_tickets, 0) AS new_tickets, coalesce(t.first_on_time, 0) AS first_on_time,
       coalesce(t.status_changes, 0) AS status_changes, coalesce(t.changes_after_lookback, 0) AS changes_after_lookback
FROM row_level r LEFT JOIN ticket_level t ON r.store_id IS NOT DISTINCT FROM t.store_id
