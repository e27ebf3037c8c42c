-- Comparable-store count, GMV and growth of the sums by (format, country), format and chain.
WITH c AS (SELECT max(transaction_date) AS cutoff FROM transactions WHERE status = 'COMPLETED'),
p AS (
  SELECT cutoff, date_trunc('year', cutoff)::DATE AS cur_start,
         (date_trunc('year', cutoff) - INTERVAL 1 YEAR)::DATE AS prior_start,
         last_day((cutoff - INTERVAL 1 YEAR)::DATE) AS prior_end
  FROM c),
s AS (
  SELECT t.store_id,
         sum(CASE WHEN t.transaction_date BETWEEN p.prior_start AND p.prior_end THEN t.total_amount END) AS gmv_prior,
         sum(CASE WHEN t.transaction_date BETWEEN p.cur_start AND p.cutoff THEN t.total_amount END) AS gmv_current
  FROM transactions t CROSS JOIN p
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0
  GROUP BY t.store_id),
q AS (
  SELECT st.country, st.format, s.gmv_prior, s.gmv_current
  FROM s JOIN stores st ON st.store_id = s.store_id CROSS JOIN p
  WHERE st.opening_date <= (p.cutoff - INTERVAL 13 MONTH)::DATE
    AND s.gmv_prior > 0 AND s.gmv_current > 0),
r AS (
  SELECT format, country, count(*) AS stores, sum(gmv_prior) AS gmv_prior, sum(gmv_current) AS gmv_current
  FROM q GROUP BY ROLLUP (format, country))
SELECT format, country, stores, gmv_prior, gmv_current,
       sign(100.0 * (gmv_current - gmv_prior)::DOUBLE / gmv_prior::DOUBLE)
         * floor(abs(100.0 * (gmv_current - gmv_prior)::DOUBLE / gmv_prior::DOUBLE) * 100 + 0.5) / 100 + 0.0 AS growth_pct
FROM r
