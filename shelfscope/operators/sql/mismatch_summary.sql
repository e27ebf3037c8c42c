-- Header-versus-lines mismatches per status and for all tickets.
WITH l AS (SELECT transaction_id, sum(quantity * unit_price) AS s FROM transaction_items GROUP BY 1),
r AS (
  SELECT t.status, l.transaction_id IS NOT NULL AS has_lines, abs(t.total_amount - l.s) AS d,
         coalesce(l.transaction_id IS NOT NULL AND abs(t.total_amount - l.s) > 0.01, false) AS m
  FROM transactions t LEFT JOIN l ON l.transaction_id = t.transaction_id)
SELECT status, count(*) AS tickets, count(*) FILTER (WHERE NOT has_lines) AS no_lines,
       count(*) FILTER (WHERE m) AS mismatches,
       floor(100.0 * count(*) FILTER (WHERE m) / count(*) * 100 + 0.5) / 100 + 0.0 AS mismatch_pct,
       min(d) FILTER (WHERE m) AS min_diff, max(d) FILTER (WHERE m) AS max_diff,
       floor(avg(d) FILTER (WHERE m)::DOUBLE * 100 + 0.5) / 100 + 0.0 AS mean_diff
FROM r GROUP BY ROLLUP (status)
