SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT _load_id) AS load_count
FROM (
    SELECT 'bronze_reviews' AS table_name, url AS key_value, _load_id FROM bronze_reviews
    UNION ALL
    SELECT 'bronze_product_ratings', sku, _load_id FROM bronze_product_ratings
)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
