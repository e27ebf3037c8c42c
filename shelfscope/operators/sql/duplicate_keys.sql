-- Rows, distinct keys and surplus rows of the primary keys and of the (ticket, item) pair.
WITH a AS (SELECT transaction_id, count(*) AS n FROM transactions GROUP BY 1),
b AS (SELECT transaction_item_id, count(*) AS n FROM transaction_items GROUP BY 1),
c AS (SELECT transaction_id, item_id, count(*) AS n FROM transaction_items GROUP BY 1, 2)
SELECT 'transactions.transaction_id' AS check_name, sum(n) AS rows, count(*) AS distinct_keys, sum(n) - count(*) AS surplus,
       count(*) FILTER (WHERE n > 1) AS keys_repeated, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_involved FROM a
UNION ALL
SELECT 'transaction_items.transaction_item_id', sum(n), count(*), sum(n) - count(*),
       count(*) FILTER (WHERE n > 1), coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM b
UNION ALL
SELECT 'transaction_items.transaction_id+item_id', sum(n), count(*), sum(n) - count(*),
       count(*) FILTER (WHERE n > 1), coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM c
