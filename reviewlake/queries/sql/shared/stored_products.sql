SELECT p._row_id, p.product__sku AS product_sku, p.product__title AS title,
    p.rating__rating AS rating, p.review, p.created_at, r.url,
    coalesce(r.merchant__identifier, 'unknown') AS merchant_id,
    r.service__id AS service_id, r.service__rating__rating AS service_rating,
    coalesce(r.service__helpful_votes, 0) AS helpful_votes,
    coalesce(r.locale, 'en_GB') AS review_locale
FROM bronze_review_products AS p
JOIN bronze_reviews AS r ON r._row_id = p._parent_id
