-- First page (20 rows) of product B000000000's reviews by helpful_vote desc, timestamp desc, id.
WITH top AS (
  SELECT * FROM product_reviews WHERE product_id = 'B000000000' AND helpful_vote IS NOT NULL
  ORDER BY helpful_vote DESC, timestamp DESC, id LIMIT 21
),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY helpful_vote DESC, timestamp DESC, id) AS INTEGER) AS position,
                  count(*) OVER () > 20 AS has_next FROM top),
imgs AS (
  SELECT review_id, list({'id': id, 'small_image_url': small_image_url, 'medium_image_url': medium_image_url,
                          'large_image_url': large_image_url, 'attachment_type': attachment_type} ORDER BY id) AS images
  FROM review_images GROUP BY review_id
)
SELECT r.position, r.id, r.user_id, r.rating, r.helpful_vote, r.timestamp, r.title, r.text,
       r.verified_purchase, coalesce(i.images, []) AS images, r.has_next
FROM ranked r LEFT JOIN imgs i ON i.review_id = r.id
WHERE r.position <= 20
