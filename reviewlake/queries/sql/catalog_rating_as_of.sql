WITH known AS (
    SELECT * FROM answers WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY request_merchant, sku, fetched_at ORDER BY arrival DESC
    ) = 1
)
SELECT delivery_id, list_idx, product_sku, response_id, a.rating AS catalog_rating,
    p.rating - a.rating AS rating_delta
FROM delivered_products AS p
ASOF LEFT JOIN known AS a
    ON a.request_merchant = p.request_merchant AND a.sku = product_sku
        AND a.fetched_at <= created_at
