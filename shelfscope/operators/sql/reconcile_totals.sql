-- Header amount against the sum of its lines, per ticket.
WITH l AS (SELECT transaction_id, sum(quantity * unit_price) AS s FROM transaction_items GROUP BY 1)
SELECT t.transaction_id, t.status, t.total_amount, l.s AS line_subtotal, abs(t.total_amount - l.s) AS abs_diff,
       l.transaction_id IS NOT NULL AS has_lines,
       coalesce(l.transaction_id IS NOT NULL AND abs(t.total_amount - l.s) > 0.01, false) AS mismatch
FROM transactions t LEFT JOIN l ON l.transaction_id = t.transaction_id
