SELECT 'reviews' AS table_name, load_id, url, NULL::INT AS list_idx,
    NULL::VARCHAR AS sku, service__rating__rating::DOUBLE AS rating
FROM page_reviews
UNION ALL
SELECT 'reviews__products', load_id, url, list_idx, product__sku, rating__rating
FROM page_products
UNION ALL
SELECT 'product_ratings', load_id, NULL, NULL, sku, rating FROM page_answers
