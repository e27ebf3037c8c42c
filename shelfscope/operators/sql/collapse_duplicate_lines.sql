-- Repeated lines merged by ticket, item, price and promo flag.
SELECT min(transaction_item_id) AS transaction_item_id, transaction_id, item_id, unit_price, was_on_promo,
       sum(quantity) AS quantity, count(*) AS lines_merged
FROM transaction_items GROUP BY transaction_id, item_id, unit_price, was_on_promo
