-- Foreign-key values with no parent row, per link, with the rows holding them.
SELECT 'transactions.store_id->stores' AS link, store_id AS orphan_value, count(*) AS rows_affected
FROM transactions WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'products.vendor_id->vendor_master', vendor_id, count(*)
FROM products WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM vendor_master WHERE vendor_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'transaction_items.item_id->products', item_id, count(*)
FROM transaction_items WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM products WHERE item_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'store_promotions.store_id->stores', store_id, count(*)
FROM store_promotions WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'transaction_items.transaction_id->transactions', transaction_id, count(*)
FROM transaction_items WHERE transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM transactions WHERE transaction_id IS NOT NULL) GROUP BY 2
