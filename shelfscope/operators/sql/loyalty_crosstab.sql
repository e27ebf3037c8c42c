-- Tickets by card flag and presence of a customer id.
SELECT loyalty_card,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND trim(customer_id) <> '') AS with_id,
       count(*) FILTER (WHERE customer_id IS NULL OR trim(customer_id) = '') AS without_id
FROM transactions GROUP BY loyalty_card
