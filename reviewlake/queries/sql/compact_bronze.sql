WITH kept AS (
    SELECT _row_id, url FROM bronze_reviews WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY _load_id DESC, _row_id DESC) = 1
)
SELECT 'bronze_reviews' AS table_name, _row_id, url AS row_key FROM kept
UNION ALL
SELECT 'bronze_review_products', p._row_id, url
FROM bronze_review_products AS p JOIN kept ON kept._row_id = p._parent_id
UNION ALL
SELECT 'bronze_product_ratings', _row_id, sku FROM bronze_product_ratings WHERE sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY _load_id DESC, _row_id DESC) = 1
