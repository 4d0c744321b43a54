-- Representative image per product: lowest-id MAIN image, else lowest-id image.
SELECT product_id, id AS image_id, variant, thumb, large, hi_res
FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                                   ORDER BY CASE WHEN variant = 'MAIN' THEN 0 ELSE 1 END, id) AS rn
      FROM product_images)
WHERE rn = 1
