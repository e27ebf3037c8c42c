-- Low-coverage pairs, lost GMV and mean coverage per category.
WITH l AS (
  SELECT t.store_id, i.item_id, t.transaction_date AS d, (i.quantity * i.unit_price) AS rev
  FROM transaction_items i JOIN transactions t ON t.transaction_id = i.transaction_id
  WHERE t.status = 'COMPLETED' AND t.total_amount > 0),
a AS (SELECT store_id, item_id, min(d) AS f, max(d) AS l, count(DISTINCT d) AS n, avg(rev)::DOUBLE AS r, sum(rev) AS tot, count(*) AS cnt FROM l GROUP BY 1, 2),
cov AS (
  SELECT a.store_id, a.item_id, p.item_name, p.category, p.vendor_id, v.vendor_name, s.format, s.country,
         (a.l - a.f + 1)::INTEGER AS span_days, (a.l - a.f + 1) - a.n AS missing_days,
         floor(100.0 * a.n / (a.l - a.f + 1) * 10 + 0.5) / 10 + 0.0 AS coverage_pct, a.r AS avg_line_revenue, a.tot, a.cnt
  FROM a JOIN stores s ON s.store_id = a.store_id JOIN products p ON p.item_id = a.item_id
  JOIN vendor_master v ON v.vendor_id = p.vendor_id),
low AS (SELECT category, coverage_pct, (sign(missing_days * CAST(tot * 100 AS HUGEINT)) * ((2 * abs(missing_days * CAST(tot * 100 AS HUGEINT)) + cnt) // (2 * cnt)))::DOUBLE / 100 AS lost FROM cov
  WHERE coverage_pct < 50 AND span_days >= 30)
SELECT category, count(*) AS pairs, floor(sum(lost::DECIMAL(38,2))::DOUBLE * 100 + 0.5) / 100 + 0.0 AS lost_gmv,
       floor(avg(coverage_pct) * 10 + 0.5) / 10 + 0.0 AS mean_coverage_pct
FROM low GROUP BY category
