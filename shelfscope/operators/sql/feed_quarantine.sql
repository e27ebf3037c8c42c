-- Feed rows that cannot be loaded, with their reason.
WITH r AS (
  SELECT transaction_id, transaction_date, store_id, total_amount, _loaded_at, _source_file,
         CASE WHEN NOT coalesce(regexp_full_match(trim(total_amount), '-?[0-9]+(\.[0-9]{1,2})?'), false) THEN 'BAD_AMOUNT'
              WHEN NOT coalesce(regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                   OR try_strptime(transaction_date, '%Y-%m-%d') IS NULL THEN 'BAD_DATE'
              WHEN store_id IS NULL THEN 'MISSING_STORE' END AS reason
  FROM ticket_feed)
SELECT * FROM r WHERE reason IS NOT NULL
