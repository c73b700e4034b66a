SELECT sku AS product_sku, rating AS catalog_rating, started_at AS rated_at,
    count(*) AS newer_reviews, avg(rating__rating) AS avg_newer_rating
FROM (
    SELECT sku, rating, started_at
    FROM bronze_product_ratings LEFT JOIN load_runs ON load_id = _load_id
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY _load_id DESC, _row_id DESC) = 1
)
JOIN bronze_review_products ON product__sku = sku
WHERE created_at > started_at OR (started_at IS NULL AND created_at IS NOT NULL)
GROUP BY ALL
