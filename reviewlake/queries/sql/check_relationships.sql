SELECT p._row_id, '_parent_id' AS column_name, 'error' AS severity, _parent_id AS missing_value
FROM bronze_review_products AS p ANTI JOIN bronze_reviews AS r ON r._row_id = p._parent_id
WHERE _parent_id IS NOT NULL
UNION ALL
SELECT p._row_id, 'product__sku', 'warn', product__sku
FROM bronze_review_products AS p ANTI JOIN bronze_product_ratings ON sku = product__sku
WHERE product__sku IS NOT NULL
