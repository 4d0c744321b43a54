-- Top 100 per window at 2026-06-07 06:00 UTC.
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
),
windows AS (
  SELECT w."window", m.product_id, CAST(sum(m.score) AS BIGINT) AS score
  FROM minutes m JOIN (VALUES ('ONE_HOUR', TIMESTAMPTZ '2026-06-07 05:00:00+00'),
                              ('ONE_DAY', TIMESTAMPTZ '2026-06-06 06:00:00+00'),
                              ('ONE_WEEK', TIMESTAMPTZ '2026-05-31 06:00:00+00')) w("window", low)
    ON m.bucket_start >= w.low AND m.bucket_start <= TIMESTAMPTZ '2026-06-07 06:00:00+00'
  GROUP BY 1, 2
)
SELECT "window", rank, product_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY "window" ORDER BY score DESC, product_id) AS rank FROM windows)
WHERE rank <= 100
