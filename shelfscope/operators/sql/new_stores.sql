-- Stores opened after the first completed sale in the data.
WITH f AS (SELECT min(transaction_date) AS d FROM transactions WHERE status = 'COMPLETED')
SELECT store_id, store_name, format, country, opening_date, (opening_date - f.d)::INTEGER AS days_after
FROM stores CROSS JOIN f WHERE opening_date > f.d
