SELECT product__sku AS product_sku, keyword, side, count(*) AS row_count,
    avg(rating__rating) AS avg_rating
FROM (SELECT DISTINCT _row_id, keyword, side FROM review_words JOIN keywords ON word = keyword)
JOIN bronze_review_products USING (_row_id)
WHERE product__sku <> ''
GROUP BY ALL
