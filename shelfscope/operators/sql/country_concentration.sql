-- GMV, tickets, mean ticket and share per country, with the combined share of the top two.
WITH c AS (
  SELECT s.country, sum(t.total_amount) AS gmv, count(*) AS tickets
  FROM transactions t JOIN stores s ON s.store_id = t.store_id
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0
  GROUP BY s.country),
r AS (
  SELECT *, floor(100.0 * gmv::DOUBLE / sum(gmv) OVER ()::DOUBLE * 10 + 0.5) / 10 + 0.0 AS share_pct,
         row_number() OVER (ORDER BY gmv DESC, country) AS rank
  FROM c)
SELECT country, gmv, tickets,
       floor((gmv / tickets)::DOUBLE * 100 + 0.5) / 100 + 0.0 AS avg_ticket,
       share_pct, rank,
       floor(sum(CASE WHEN rank <= 2 THEN share_pct END) OVER () * 10 + 0.5) / 10 + 0.0 AS top_share_pct
FROM r
