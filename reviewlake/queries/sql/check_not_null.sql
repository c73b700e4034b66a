SELECT 'bronze_reviews' AS table_name, 'url' AS column_name, _row_id
FROM bronze_reviews WHERE url IS NULL
UNION ALL
SELECT 'bronze_review_products', 'product__sku', _row_id
FROM bronze_review_products WHERE product__sku IS NULL
UNION ALL
SELECT 'bronze_review_products', '_parent_id', _row_id
FROM bronze_review_products WHERE _parent_id IS NULL
UNION ALL
SELECT 'bronze_product_ratings', 'sku', _row_id FROM bronze_product_ratings WHERE sku IS NULL
