-- Funnel per UTC day of [2026-05-01, 2026-06-01), quiet days zero-filled.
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
),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-05-01', DATE '2026-06-01', INTERVAL 1 DAY) t(d)),
per_day AS (
  SELECT CAST(occurred_at AS DATE) AS day,
         count(*) FILTER (WHERE event_type = 'SEARCH') AS s,
         count(*) FILTER (WHERE event_type = 'PRODUCT_VIEW') AS v,
         count(*) FILTER (WHERE event_type = 'ADD_TO_CART') AS c,
         count(*) FILTER (WHERE event_type = 'PURCHASE') AS p
  FROM stored WHERE occurred_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY 1
),
counts AS (
  SELECT days.day, coalesce(s, 0) AS s, coalesce(v, 0) AS v, coalesce(c, 0) AS c, coalesce(p, 0) AS p
  FROM days LEFT JOIN per_day USING (day)
)
SELECT day, 'SEARCH' AS step, 1 AS step_order, s AS event_count, CAST(NULL AS DOUBLE) AS rate_from_previous,
       CASE WHEN s > 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS rate_from_search FROM counts
UNION ALL SELECT day, 'PRODUCT_VIEW', 2, v, coalesce(v::DOUBLE / nullif(s, 0), 0.0), coalesce(v::DOUBLE / nullif(s, 0), 0.0) FROM counts
UNION ALL SELECT day, 'ADD_TO_CART', 3, c, coalesce(c::DOUBLE / nullif(v, 0), 0.0), coalesce(c::DOUBLE / nullif(s, 0), 0.0) FROM counts
UNION ALL SELECT day, 'PURCHASE', 4, p, coalesce(p::DOUBLE / nullif(c, 0), 0.0), coalesce(p::DOUBLE / nullif(s, 0), 0.0) FROM counts
