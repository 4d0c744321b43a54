-- Products whose title contains 'cable' as literal text, ignoring case.
SELECT id, title FROM catalog_products WHERE title IS NOT NULL AND contains(lower(title), 'cable')
