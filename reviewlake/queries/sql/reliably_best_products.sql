SELECT merchant_id,
    row_number() OVER (PARTITION BY merchant_id ORDER BY adjusted_rating DESC, product_sku)::INT
        AS place,
    product_sku, ratings, avg_rating, adjusted_rating
FROM (
    SELECT merchant_id, product_sku, count(*) AS ratings, avg(rating) AS avg_rating,
        (sum(rating) + 10 * max(usual)) / (count(*) + 10) AS adjusted_rating
    FROM (
        SELECT *, sum(rating) OVER merchant / count(*) OVER merchant AS usual
        FROM stored_products WHERE product_sku <> '' AND rating BETWEEN 1 AND 5
        WINDOW merchant AS (PARTITION BY merchant_id)
    )
    GROUP BY ALL
)
QUALIFY place <= 5
