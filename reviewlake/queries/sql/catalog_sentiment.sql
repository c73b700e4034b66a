SELECT _row_id, sku,
    CASE
        WHEN average_rating >= 4 AND NOT isnan(average_rating) THEN 'positive'
        WHEN average_rating = 3 THEN 'neutral'
        WHEN average_rating IS NOT NULL THEN 'negative'
        ELSE coalesce((SELECT arg_min(side, list_position(regexp_split_to_array(
            lower(review_text), '[\pZ\t-\r\x1c-\x1f\x85]+'), keyword)) FROM keywords), 'neutral')
    END AS category
FROM bronze_product_ratings
