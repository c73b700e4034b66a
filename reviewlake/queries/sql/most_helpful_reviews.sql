SELECT merchant_id, product_sku, if(rating >= 4, 'positive', 'negative') AS side,
    _row_id AS product_row_id, url AS review_id, helpful_votes, review AS review_text
FROM stored_products
WHERE product_sku <> '' AND review <> '' AND (rating >= 4 OR rating <= 2)
QUALIFY row_number() OVER (
    PARTITION BY merchant_id, product_sku, side
    ORDER BY helpful_votes DESC, created_at DESC NULLS LAST, _row_id
) = 1
