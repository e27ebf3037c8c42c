-- Year-to-date same-store growth with rank and peer totals within (format, country).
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
  SELECT st.country, st.format, s.store_id, st.store_name, s.gmv_prior, s.gmv_current,
         100.0 * (s.gmv_current - s.gmv_prior)::DOUBLE / s.gmv_prior::DOUBLE AS g
  FROM s JOIN stores st ON st.store_id = s.store_id CROSS JOIN p
  WHERE st.opening_date <= (p.cutoff - INTERVAL 13 MONTH)::DATE
    AND s.gmv_prior > 0 AND s.gmv_current > 0),
w AS (
  SELECT *, sum(gmv_prior) OVER pw AS pp, sum(gmv_current) OVER pw AS pc, count(*) OVER pw AS n,
         row_number() OVER (PARTITION BY format, country ORDER BY g DESC, store_id) AS rk
  FROM q WINDOW pw AS (PARTITION BY format, country))
SELECT country, format, store_id, store_name, gmv_prior, gmv_current,
       sign(g) * floor(abs(g) * 100 + 0.5) / 100 + 0.0 AS growth_pct,
       rk AS growth_rank, n AS peer_stores,
       sign(100.0 * (pc - pp)::DOUBLE / pp::DOUBLE) * floor(abs(100.0 * (pc - pp)::DOUBLE / pp::DOUBLE) * 100 + 0.5) / 100 + 0.0 AS peer_growth_pct,
       pc AS peer_gmv_current
FROM w
