SELECT response_id, answer_idx, load_id, request_merchant, request_sku, mentions, sku, title, rating
FROM answers
JOIN (
    SELECT load_id, request_merchant, product_sku AS request_sku, count(*) AS mentions
    FROM delivered_products WHERE product_sku <> '' GROUP BY ALL
) USING (load_id, request_merchant, request_sku)
