-- Every stored review with its images in image-id order.
SELECT r.id, coalesce(list({'id': i.id, 'small_image_url': i.small_image_url,
                            'medium_image_url': i.medium_image_url, 'large_image_url': i.large_image_url,
                            'attachment_type': i.attachment_type} ORDER BY i.id)
                      FILTER (WHERE i.id IS NOT NULL), []) AS images
FROM product_reviews r LEFT JOIN review_images i ON i.review_id = r.id
GROUP BY r.id
