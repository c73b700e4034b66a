WITH top_five AS (
    SELECT * FROM gold_summary ORDER BY review_count DESC, product_sku NULLS LAST LIMIT 5
), key_columns(table_name, column_name, keys) AS (
    SELECT 'bronze_reviews', 'url', list(url) FROM bronze_reviews
    UNION ALL SELECT 'bronze_product_ratings', 'sku', list(sku) FROM bronze_product_ratings
    UNION ALL SELECT 'stg_product_ratings', 'product_sku', list(sku) FROM bronze_product_ratings
    UNION ALL SELECT 'stg_reviews', 'review_id', list(review_id) FROM staged_reviews
    UNION ALL SELECT 'product_summary', 'product_sku', list(product_sku) FROM gold_summary
    UNION ALL SELECT 'product_ratings_summary', 'product_sku', list(product_sku) FROM gold_summary
), null_counts(table_name, column_name, failures) AS (
    SELECT table_name, column_name, coalesce(len(keys) - list_count(keys), 0) FROM key_columns
    UNION ALL SELECT 'bronze_review_products', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['product__sku', '_parent_id'])) FROM bronze_review_products
    ) ON *)
    UNION ALL SELECT 'stg_reviews', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['merchant_id', 'rating_min', 'rating_max',
            'moderation_status', 'verification_state', 'helpful_votes', 'review_locale']))
        FROM staged_reviews
    ) ON *)
    UNION ALL SELECT 'top_products_by_reviews', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['product_sku', 'review_count'])) FROM top_five
    ) ON *)
    UNION ALL SELECT 'stg_product_ratings', 'merchant_id', 0
    UNION ALL SELECT 'product_summary', 'merchant_id', count(*) - count(merchant_id)
        FROM gold_summary
), results(table_name, column_name, check_name, severity, failures) AS (
    SELECT table_name, column_name, 'not_null', 'error', failures FROM null_counts
    UNION ALL
    SELECT table_name, column_name, 'unique', 'error',
        coalesce(len(list_filter(map_values(list_histogram(keys)), lambda n: n > 1)), 0)
    FROM key_columns
    UNION ALL
    SELECT 'bronze_review_products', 'rating__rating', 'accepted_values', 'error',
        count(DISTINCT rating__rating)
    FROM bronze_review_products WHERE rating__rating NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'stg_reviews', 'service_rating', 'accepted_values', 'error',
        count(DISTINCT service_rating)
    FROM staged_reviews WHERE service_rating NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'bronze_review_products', 'product__sku', 'relationships', 'warn', count(product__sku)
    FROM bronze_review_products ANTI JOIN bronze_product_ratings ON sku = product__sku
    UNION ALL
    SELECT 'bronze_review_products', '_parent_id', 'relationships', 'error', count(_parent_id)
    FROM bronze_review_products ANTI JOIN bronze_reviews AS r ON r._row_id = _parent_id
    UNION ALL
    SELECT 'stg_product_ratings', 'product_rating', 'valid_range', 'error', count(*)
    FROM bronze_product_ratings WHERE rating NOT BETWEEN 1 AND 5 OR isnan(rating)
    UNION ALL
    SELECT 'stg_reviews', 'last_updated_date', 'no_future_dates', 'error', count(*)
    FROM staged_reviews WHERE last_updated_date >= TIMESTAMPTZ '2025-01-02 00:00:00+00'
    UNION ALL
    SELECT 'stg_reviews', '*', 'critical_fields', 'error', count(*)
    FROM staged_reviews
    WHERE merchant_id || rating_min || rating_max || moderation_status || verification_state
        || helpful_votes || review_locale IS NULL
)
SELECT * REPLACE (failures::BIGINT AS failures), if(failures = 0, 'pass', severity) AS status
FROM results
