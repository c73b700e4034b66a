SELECT DISTINCT load_id, request_merchant, product_sku
FROM delivered_products WHERE product_sku <> ''
