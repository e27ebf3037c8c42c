-- Catalogue items that appear on no ticket line.
SELECT item_id, item_name, category, vendor_id FROM products p
WHERE NOT EXISTS (SELECT 1 FROM transaction_items i WHERE i.item_id = p.item_id)
