SELECT * FROM answers
SEMI JOIN (
    SELECT load_id, request_merchant, product__sku AS request_sku
    FROM page_products WHERE product__sku <> ''
) USING (load_id, request_merchant, request_sku)
