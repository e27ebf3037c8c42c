-- Share of days with completed sales per store.
WITH d AS (SELECT store_id, transaction_date FROM transactions WHERE status = 'COMPLETED' GROUP BY 1, 2),
s AS (SELECT store_id, min(transaction_date) AS f, max(transaction_date) AS l, count(*) AS a FROM d GROUP BY 1)
SELECT store_id, f AS first_sale, l AS last_sale, a AS active_days, (l - f + 1)::INTEGER AS expected_days,
       (l - f + 1) - a AS missing_days,
       floor(100.0 * a / (l - f + 1) * 100 + 0.5) / 100 + 0.0 AS coverage_pct,
       100.0 * a / (l - f + 1) < 95 AS low_coverage
FROM s
