-- Lines whose (ticket, item) pair repeats, with group size and an identical-twin flag.
SELECT i.transaction_item_id, i.transaction_id, i.item_id, i.quantity, i.unit_price, i.was_on_promo,
       (SELECT count(*) FROM transaction_items j WHERE j.transaction_id = i.transaction_id AND j.item_id = i.item_id) AS group_rows,
       EXISTS (SELECT 1 FROM transaction_items j
               WHERE j.transaction_id = i.transaction_id AND j.item_id = i.item_id
                 AND j.transaction_item_id <> i.transaction_item_id
                 AND j.quantity = i.quantity AND j.unit_price = i.unit_price AND j.was_on_promo = i.was_on_promo) AS identical_twin
FROM transaction_items i
WHERE (SELECT count(*) FROM transaction_items j WHERE j.transaction_id = i.transaction_id AND j.item_id = i.item_id) > 1
