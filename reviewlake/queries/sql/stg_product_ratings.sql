SELECT sku AS product_sku, rating AS product_rating, _load_id, _row_id,
    'quillmoss-gifts' AS merchant_id
FROM bronze_product_ratings
