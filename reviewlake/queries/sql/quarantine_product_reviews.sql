SELECT _row_id, coalesce(reason = 'no_catalog_row', true) AS accepted, reason
FROM (
    SELECT _row_id,
        CASE
            WHEN NOT EXISTS (SELECT 1 FROM bronze_reviews AS r WHERE r._row_id = p._parent_id)
                THEN 'no_parent'
            WHEN product__sku IS NULL THEN 'null_sku'
            WHEN rating__rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
            WHEN NOT EXISTS (SELECT 1 FROM bronze_product_ratings WHERE sku = p.product__sku)
                THEN 'no_catalog_row'
        END AS reason
    FROM bronze_review_products AS p
)
