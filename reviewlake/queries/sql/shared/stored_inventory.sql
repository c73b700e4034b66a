SELECT 'reviews' AS table_name, _load_id AS load_id, url, NULL::INT AS list_idx,
    NULL::VARCHAR AS sku, service__rating__rating::DOUBLE AS rating
FROM bronze_reviews
UNION ALL
SELECT 'reviews__products', r._load_id, r.url, p._list_idx, p.product__sku, p.rating__rating
FROM bronze_review_products AS p LEFT JOIN bronze_reviews AS r ON r._row_id = p._parent_id
UNION ALL
SELECT 'product_ratings', _load_id, NULL, NULL, sku, rating FROM bronze_product_ratings
