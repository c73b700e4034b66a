SELECT delivery_id, list_idx, response_id, answer_idx, product_sku, p.rating AS product_rating,
    a.sku AS returned_sku, a.rating AS catalog_rating
FROM delivered_products AS p
JOIN answers AS a
    ON a.load_id = p.load_id AND a.request_merchant = p.request_merchant
        AND request_sku = product_sku
WHERE product_sku <> ''
    AND a.fetched_at BETWEEN p.fetched_at - INTERVAL 12 HOURS AND p.fetched_at + INTERVAL 12 HOURS
