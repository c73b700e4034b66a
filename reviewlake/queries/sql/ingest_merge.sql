SELECT 'reviews' AS table_name, load_id, url, NULL::INT AS list_idx,
    NULL::VARCHAR AS sku, service__rating__rating::DOUBLE AS rating
FROM winning_page_reviews
UNION ALL
SELECT 'reviews__products', load_id, url, list_idx, product__sku, rating__rating
FROM winning_page_products
UNION ALL
SELECT 'product_ratings', load_id, NULL, NULL, sku, rating FROM winning_page_answers
UNION ALL
SELECT * FROM stored_inventory AS old
WHERE NOT EXISTS (SELECT 1 FROM page_reviews WHERE url = old.url)
    AND NOT (table_name = 'product_ratings'
        AND EXISTS (SELECT 1 FROM page_answers WHERE sku = old.sku))
