SELECT _row_id, generate_subscripts(words, 1) AS position, unnest(words) AS word
FROM (
    SELECT _row_id, regexp_split_to_array(lower(review), '[\pZ\t-\r\x1c-\x1f\x85]+') AS words
    FROM bronze_review_products
)
