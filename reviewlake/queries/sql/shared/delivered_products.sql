SELECT * EXCLUDE (item),
    item.product.sku AS product_sku, item.product.title AS title, item.rating.rating AS rating,
    item.review AS review, item.created_at AS created_at
FROM (
    SELECT delivery_id, load_id, request_merchant, fetched_at, url,
        coalesce(merchant.identifier, 'unknown') AS merchant_id,
        service.id AS service_id, service.rating.rating AS service_rating,
        (generate_subscripts(products, 1) - 1)::INT AS list_idx, unnest(products) AS item
    FROM review_docs
)
