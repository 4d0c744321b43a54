-- Stored behaviour events: valid, reduced, earliest delivery per id.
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
),
envelope AS (
  SELECT event_id, event_type, user_id,
         coalesce(occurred_at, received_at) AS occurred_at,
         CASE WHEN event_type IN ('SEARCH', 'PRODUCT_VIEW') THEN keyword END AS keyword,
         CASE WHEN event_type IN ('PRODUCT_VIEW', 'ADD_TO_CART') THEN product_id END AS product_id,
         CASE WHEN event_type = 'PURCHASE' THEN order_id END AS order_id,
         CASE WHEN event_type = 'PRODUCT_VIEW' THEN search_event_id END AS search_event_id,
         received_at AS created_at
  FROM checked WHERE reason IS NULL
),
stored AS (
  SELECT event_id, f.event_type, f.user_id, f.occurred_at, f.keyword, f.product_id,
         f.order_id, f.search_event_id, f.created_at
  FROM (SELECT event_id, min({'created_at': created_at,
                              'event_type_null': event_type IS NULL, 'event_type': event_type,
                              'user_id_null': user_id IS NULL, 'user_id': user_id,
                              'occurred_at_null': occurred_at IS NULL, 'occurred_at': occurred_at,
                              'keyword_null': keyword IS NULL, 'keyword': keyword,
                              'product_id_null': product_id IS NULL, 'product_id': product_id,
                              'order_id_null': order_id IS NULL, 'order_id': order_id,
                              'search_event_id_null': search_event_id IS NULL,
                              'search_event_id': search_event_id}) AS f
        FROM envelope GROUP BY event_id)
)
SELECT * FROM stored
