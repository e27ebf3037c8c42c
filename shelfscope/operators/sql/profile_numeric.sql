-- Descriptive statistics of ticket amounts, line quantities and line prices.
SELECT 'transactions' AS table_name, 'total_amount' AS column_name, count(total_amount) AS count,
       avg(total_amount::DOUBLE) AS mean, stddev_samp(total_amount::DOUBLE) AS std, min(total_amount::DOUBLE) AS min,
       quantile_cont(total_amount::DOUBLE, 0.25) AS p25, quantile_cont(total_amount::DOUBLE, 0.5) AS p50,
       quantile_cont(total_amount::DOUBLE, 0.75) AS p75, max(total_amount::DOUBLE) AS max
FROM transactions
UNION ALL
SELECT 'transaction_items', 'quantity', count(quantity), avg(quantity::DOUBLE), stddev_samp(quantity::DOUBLE), min(quantity::DOUBLE),
       quantile_cont(quantity::DOUBLE, 0.25), quantile_cont(quantity::DOUBLE, 0.5), quantile_cont(quantity::DOUBLE, 0.75), max(quantity::DOUBLE)
FROM transaction_items
UNION ALL
SELECT 'transaction_items', 'unit_price', count(unit_price), avg(unit_price::DOUBLE), stddev_samp(unit_price::DOUBLE), min(unit_price::DOUBLE),
       quantile_cont(unit_price::DOUBLE, 0.25), quantile_cont(unit_price::DOUBLE, 0.5), quantile_cont(unit_price::DOUBLE, 0.75), max(unit_price::DOUBLE)
FROM transaction_items
