-- One typed row per ticket: the newest feed row that parses.
WITH ok AS (
  SELECT *, trim(total_amount) AS amt FROM ticket_feed
  WHERE coalesce(regexp_full_match(trim(total_amount), '-?[0-9]+(\.[0-9]{1,2})?'), false)
    AND coalesce(regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
    AND try_strptime(transaction_date, '%Y-%m-%d') IS NOT NULL AND store_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _loaded_at DESC, _source_file DESC) AS rn FROM ok)
SELECT transaction_id, CAST(transaction_date AS DATE) AS transaction_date, store_id,
       CASE WHEN trim(customer_id) <> '' THEN customer_id END AS customer_id,
       CASE loyalty_card WHEN 'True' THEN true WHEN 'False' THEN false END AS loyalty_card,
       payment_method, CAST(amt AS DECIMAL(18,2)) AS total_amount, status, sold_at, _loaded_at
FROM r WHERE rn = 1
