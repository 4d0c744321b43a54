-- Decision per executing order at 2026-06-07 06:00:00 (local time).
WITH active AS (
  SELECT order_id, count(*) AS n, min(id) AS payment_id, arg_min(expires_at, id) AS expires_at
  FROM payments WHERE status IN ('NOT_STARTED', 'EXECUTING') GROUP BY order_id
)
SELECT o.id AS order_id,
       CASE WHEN coalesce(a.n, 0) > 1 THEN 'ERROR'
            WHEN coalesce(a.n, 0) = 0 THEN 'RECOVER'
            WHEN a.expires_at IS NOT NULL AND a.expires_at <= TIMESTAMP '2026-06-07 06:00:00' THEN 'EXPIRE'
            ELSE 'REUSE' END AS outcome,
       CASE WHEN a.n = 1 THEN a.payment_id END AS payment_id
FROM shop_orders o LEFT JOIN active a ON a.order_id = o.id
WHERE o.status = 'EXECUTING'
