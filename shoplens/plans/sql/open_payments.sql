-- First OPEN_PAYMENT per order and the answer it gets.
WITH req AS (
  SELECT order_id, command_id, issued_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY issued_at, command_id) AS rn
    FROM order_commands WHERE command = 'OPEN_PAYMENT') WHERE rn = 1
),
paid AS (SELECT DISTINCT order_id FROM payments)
SELECT r.order_id, r.command_id,
       CASE WHEN o.id IS NULL THEN 'UNKNOWN_ORDER'
            WHEN o.status IN ('COMPLETED', 'CANCELED', 'EXPIRED') THEN 'REFUSED'
            WHEN o.status = 'EXECUTING' OR p.order_id IS NOT NULL THEN 'RESOLVE'
            ELSE 'OPENED' END AS outcome,
       CASE WHEN o.id IS NOT NULL AND o.status IN ('NOT_STARTED', 'PENDING') AND p.order_id IS NULL
            THEN CAST(o.total_amount AS DECIMAL(13,4)) END AS amount,
       CASE WHEN o.id IS NOT NULL AND o.status IN ('NOT_STARTED', 'PENDING') AND p.order_id IS NULL
            THEN CAST(r.issued_at + INTERVAL 5 MINUTE AS TIMESTAMP) END AS expires_at
FROM req r LEFT JOIN shop_orders o ON o.id = r.order_id LEFT JOIN paid p ON p.order_id = r.order_id
