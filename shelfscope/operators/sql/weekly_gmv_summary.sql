-- Number of weeks and mean, maximum and minimum chain-wide weekly GMV.
WITH w AS (
  SELECT strftime(t.transaction_date, '%G-W%V') AS iso_week, sum(t.total_amount) AS gmv
  FROM transactions t JOIN stores s ON s.store_id = t.store_id
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0
  GROUP BY 1)
SELECT count(*) AS weeks,
       floor(avg(gmv)::DOUBLE * 100 + 0.5) / 100 + 0.0 AS mean_gmv,
       max(gmv) AS max_gmv, min(gmv) AS min_gmv
FROM w
