SELECT request_merchant, sku, load_id, response_id, request_sku, since_period, title, rating
FROM merchant_catalogs
