SELECT product__sku AS product_sku, count(DISTINCT service__id) AS review_count,
    round(avg(service__rating__rating) * 100) / 100 AS avg_service_rating,
    count(review) AS reviews_with_text,
    min(created_at) AS first_review_date, max(created_at) AS latest_review_date,
    NULL::DOUBLE AS catalog_rating, NULL::DOUBLE AS rating_delta
FROM winning_page_products
WHERE merchant__identifier = 'quillmoss-gifts'
GROUP BY product__sku
