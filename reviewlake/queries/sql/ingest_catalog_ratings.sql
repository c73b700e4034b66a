SELECT sku, load_id, request_sku, title, rating,
    CASE
        WHEN average_rating >= 4 AND NOT isnan(average_rating) THEN 'positive'
        WHEN average_rating = 3 THEN 'neutral'
        WHEN average_rating IS NOT NULL THEN 'negative'
        ELSE coalesce((SELECT arg_min(side, list_position(regexp_split_to_array(
            lower(review_text), '[\pZ\t-\r\x1c-\x1f\x85]+'), keyword)) FROM keywords), 'neutral')
    END AS category
FROM (
    SELECT * FROM answers
    SEMI JOIN (
        SELECT load_id, request_merchant, product_sku AS request_sku
        FROM delivered_products WHERE product_sku <> ''
    ) USING (load_id, request_merchant, request_sku)
    WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY arrival DESC) = 1
)
