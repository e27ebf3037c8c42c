-- Tickets by payment method and card flag, zero-filled.
SELECT payment_method,
       count(*) FILTER (WHERE loyalty_card = true) AS card_true,
       count(*) FILTER (WHERE loyalty_card = false) AS card_false,
       count(*) FILTER (WHERE loyalty_card IS NULL) AS card_null
FROM transactions GROUP BY payment_method
