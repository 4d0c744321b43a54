-- First failing rule of each distinct confirmation against stored payments.
WITH c AS (SELECT DISTINCT ON (command_id) * FROM order_commands WHERE command = 'CONFIRM_PAYMENT')
SELECT c.command_id,
       CASE WHEN p.id IS NULL THEN 'NO_PAYMENT'
            WHEN p.status IS DISTINCT FROM 'NOT_STARTED' THEN 'NOT_STARTED'
            WHEN c.payment_key IS NULL OR trim(c.payment_key, E' \t\n\r\f\v') = '' THEN 'BLANK_KEY'
            WHEN p.order_id <> c.order_id THEN 'ORDER_MISMATCH'
            WHEN c.amount IS NULL OR c.amount < 0 THEN 'NEGATIVE_AMOUNT'
            WHEN c.amount <> p.amount * 1400 THEN 'AMOUNT_MISMATCH'
            ELSE 'OK' END AS result
FROM c LEFT JOIN payments p ON p.id = c.payment_id
