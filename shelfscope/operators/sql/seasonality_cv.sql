-- Mean, sample standard deviation and coefficient of variation of weekly GMV per format.
WITH w AS (
  SELECT strftime(t.transaction_date, '%G-W%V') AS iso_week, s.format, sum(t.total_amount)::DOUBLE AS gmv
  FROM transactions t JOIN stores s ON s.store_id = t.store_id
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0
  GROUP BY 1, 2)
SELECT format, count(*) AS weeks, avg(gmv) AS mean_gmv, stddev_samp(gmv) AS std_gmv,
       100.0 * stddev_samp(gmv) / nullif(avg(gmv), 0) AS cv_pct
FROM w GROUP BY format
