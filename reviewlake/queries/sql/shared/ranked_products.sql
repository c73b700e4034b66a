SELECT *,
    row_number() OVER (
        PARTITION BY merchant_id
        ORDER BY review_count DESC, avg_product_review_rating DESC NULLS LAST,
            product_sku NULLS LAST
    )::INT AS place
FROM (
    SELECT merchant_id, product_sku, max(title) AS product_title,
        count(DISTINCT service_id) AS review_count,
        round(avg(rating) * 100) / 100 AS avg_product_review_rating
    FROM stored_products GROUP BY ALL
)
