-- Invalid raw events with the first rule each breaks.
WITH checked AS (
  SELECT *, CASE
      WHEN user_id IS NULL OR user_id <= 0 THEN 'USER'
      WHEN event_type IS NULL OR event_type NOT IN ('SEARCH', 'PRODUCT_VIEW', 'ADD_TO_CART', 'PURCHASE') THEN 'TYPE'
      WHEN event_type = 'SEARCH' AND (keyword IS NULL OR regexp_matches(keyword, '^\s*$')) THEN 'KEYWORD'
      WHEN event_type IN ('PRODUCT_VIEW', 'ADD_TO_CART') AND (product_id IS NULL OR product_id <= 0) THEN 'PRODUCT'
      WHEN event_type = 'PURCHASE' AND (order_id IS NULL OR order_id <= 0) THEN 'ORDER'
      WHEN event_type = 'PRODUCT_VIEW' AND ((search_event_id IS NOT NULL AND search_event_id <= 0)
           OR (keyword IS NOT NULL AND regexp_matches(keyword, '^\s*$'))) THEN 'VIEW_FIELDS'
    END AS reason
  FROM user_events
)
SELECT event_id, received_at, reason FROM checked WHERE reason IS NOT NULL
