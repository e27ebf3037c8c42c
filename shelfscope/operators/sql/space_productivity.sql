-- GMV and tickets per square metre in the quarter before the cutoff's quarter, ranked within format.
WITH c AS (SELECT max(transaction_date) AS cutoff FROM transactions WHERE status = 'COMPLETED'),
p AS (SELECT (date_trunc('quarter', cutoff) - INTERVAL 3 MONTH)::DATE AS qs,
             (date_trunc('quarter', cutoff) - INTERVAL 1 DAY)::DATE AS qe FROM c),
s AS (
  SELECT t.store_id, sum(t.total_amount) AS gmv, count(*) AS tickets
  FROM transactions t CROSS JOIN p
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0 AND t.transaction_date BETWEEN p.qs AND p.qe
  GROUP BY t.store_id),
b AS (
  SELECT st.store_id, st.store_name, st.country, st.format, st.region, st.size_sqm,
         coalesce(s.gmv, 0) AS gmv, coalesce(s.tickets, 0) AS tickets,
         CASE WHEN coalesce(s.tickets, 0) > 0 THEN s.gmv::DOUBLE / nullif(st.size_sqm, 0)::DOUBLE END AS gps,
         CASE WHEN coalesce(s.tickets, 0) > 0 THEN s.tickets::DOUBLE / nullif(st.size_sqm, 0)::DOUBLE END AS tps
  FROM stores st LEFT JOIN s ON s.store_id = st.store_id),
r AS (
  SELECT *, quantile_cont(gps, 0.25) OVER (PARTITION BY format) AS p25,
         percent_rank() OVER (PARTITION BY format ORDER BY gps ASC NULLS FIRST) AS prk,
         row_number() OVER (PARTITION BY format ORDER BY gps DESC NULLS LAST, store_id) AS rk
  FROM b)
SELECT store_id, store_name, country, format, region, size_sqm, gmv, tickets,
       sign(gps) * floor(abs(gps) * 100 + 0.5) / 100 + 0.0 AS gmv_per_sqm,
       sign(tps) * floor(abs(tps) * 10000 + 0.5) / 10000 + 0.0 AS tx_per_sqm,
       coalesce(floor((gmv / nullif(tickets, 0))::DOUBLE * 100 + 0.5) / 100 + 0.0, 0.0) AS avg_ticket,
       rk AS format_rank,
       floor(prk * 100 * 10 + 0.5) / 10 + 0.0 AS format_percentile,
       CASE WHEN gps < p25 THEN 'BAJO_RENDIMIENTO' ELSE 'NORMAL' END AS class
FROM r
