SELECT merchant_id, product__sku AS product_sku, count(*) AS product_rows,
    count(*) FILTER (copy > 1) AS repeated_rows, avg(rating__rating) AS avg_rating,
    avg(rating__rating) FILTER (copy = 1) AS avg_rating_without_repeats
FROM (
    SELECT _row_id AS _parent_id, coalesce(merchant__identifier, 'unknown') AS merchant_id,
        row_number() OVER (PARTITION BY group_id ORDER BY _load_id DESC, _row_id DESC) AS copy
    FROM bronze_reviews JOIN review_groups USING (_row_id)
)
JOIN bronze_review_products USING (_parent_id)
GROUP BY merchant_id, product__sku HAVING repeated_rows > 0
