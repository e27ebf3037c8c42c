-- Zero and negative ticket totals per status and overall.
SELECT status, count(*) AS tickets,
       count(*) FILTER (WHERE total_amount = 0) AS zero,
       count(*) FILTER (WHERE total_amount < 0) AS negative,
       floor(100.0 * count(*) FILTER (WHERE total_amount = 0) / count(*) * 10000 + 0.5) / 10000 + 0.0 AS zero_pct,
       floor(100.0 * count(*) FILTER (WHERE total_amount < 0) / count(*) * 10000 + 0.5) / 10000 + 0.0 AS negative_pct
FROM transactions GROUP BY ROLLUP (status)
