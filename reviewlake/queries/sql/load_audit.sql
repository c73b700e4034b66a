SELECT
    CASE table_name
        WHEN 'reviews' THEN 'bronze_reviews'
        WHEN 'reviews__products' THEN 'bronze_review_products'
        ELSE 'bronze_product_ratings'
    END AS table_name,
    load_id, write_mode, count(*) AS row_count, count(DISTINCT row_key) AS distinct_keys,
    count(*) - count(row_key) AS null_keys
FROM (SELECT *, if(table_name = 'reviews', url, sku) AS row_key FROM stored_inventory)
LEFT JOIN load_runs USING (load_id)
GROUP BY ALL
