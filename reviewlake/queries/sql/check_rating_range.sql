SELECT _row_id, sku AS product_sku, rating AS product_rating
FROM bronze_product_ratings WHERE rating NOT BETWEEN 1 AND 5 OR isnan(rating)
