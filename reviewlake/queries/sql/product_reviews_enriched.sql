SELECT _row_id AS product_row_id, catalog_row_id, merchant_id, product_sku, title AS product_title,
    rating AS product_review_rating, review AS product_review_text, created_at AS review_created_at,
    service_id, service_rating, catalog_value AS catalog_rating
FROM rated_products
