-- First page (20 rows) of ELECTRONICS products by average_rating desc, ties by id.
WITH img AS (
  SELECT product_id, variant, thumb, large, hi_res
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                                     ORDER BY CASE WHEN variant = 'MAIN' THEN 0 ELSE 1 END, id) AS rn
        FROM product_images) WHERE rn = 1
),
top AS (SELECT * FROM catalog_products
        WHERE main_category = 'ELECTRONICS' AND average_rating IS NOT NULL
        ORDER BY average_rating DESC, id LIMIT 21),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY average_rating DESC, id) AS INTEGER) AS position,
                  count(*) OVER () > 20 AS has_next FROM top),
page AS (SELECT * FROM ranked WHERE position <= 20)
SELECT r.position, r.id, r.title, r.average_rating, r.rating_number, r.price,
       CASE WHEN i.variant IS NULL AND i.thumb IS NULL AND i.large IS NULL AND i.hi_res IS NULL THEN NULL
            ELSE {'variant': i.variant, 'thumb': i.thumb, 'large': i.large, 'hi_res': i.hi_res} END AS image,
       r.has_next, last(r.id ORDER BY r.position) OVER () AS next_cursor
FROM page r LEFT JOIN img i ON i.product_id = r.id
