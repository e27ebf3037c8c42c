-- Lines of valid tickets with revenue and product, vendor and store attributes.
SELECT i.transaction_item_id, i.transaction_id, t.transaction_date, t.store_id, i.item_id,
       i.quantity, i.unit_price, i.was_on_promo, i.quantity * i.unit_price AS revenue,
       p.item_name, p.category, p.vendor_id, p.cost, v.vendor_name, v.tier, s.format, s.country
FROM transaction_items i
JOIN transactions t ON t.transaction_id = i.transaction_id
LEFT JOIN products p ON p.item_id = i.item_id
LEFT JOIN vendor_master v ON v.vendor_id = p.vendor_id
LEFT JOIN stores s ON s.store_id = t.store_id
WHERE t.status = 'COMPLETED' AND t.total_amount > 0
