SELECT *, avg_rating - catalog_rating AS rating_delta
FROM (
    SELECT merchant_id, product_sku, period_days, count(DISTINCT service_id) AS review_count,
        avg(rating) AS avg_rating,
        (SELECT max(c.rating) FROM bronze_product_ratings AS c WHERE sku = product_sku)
            AS catalog_rating
    FROM stored_products, unnest([7, 30, 90, 365]) AS periods(period_days)
    WHERE product_sku <> ''
        AND timezone('UTC', created_at) < TIMESTAMP '2025-01-01'
        AND timezone('UTC', created_at) >= TIMESTAMP '2025-01-01' - to_days(period_days)
    GROUP BY merchant_id, product_sku, period_days
)
