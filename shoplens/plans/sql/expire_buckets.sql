-- Minute buckets kept by the seven-day retention at 2026-06-07 06:00 UTC.
WITH scored AS (
  SELECT event_id, product_id,
         CAST(CASE event_type WHEN 'SEARCH' THEN 1 WHEN 'PRODUCT_VIEW' THEN 3 WHEN 'ADD_TO_CART' THEN 10 ELSE 0 END AS BIGINT) AS score,
         coalesce(occurred_at, TIMESTAMPTZ '2026-06-07 06:00:00+00') AS occurred_at
  FROM user_events
),
deltas AS (SELECT * FROM scored WHERE product_id IS NOT NULL AND score <> 0),
minutes AS (
  SELECT date_trunc('minute', occurred_at) AS bucket_start, product_id, CAST(sum(score) AS BIGINT) AS score
  FROM deltas GROUP BY 1, 2
)
SELECT * FROM minutes WHERE bucket_start >= TIMESTAMPTZ '2026-05-31 06:00:00+00'
