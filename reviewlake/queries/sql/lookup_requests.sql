SELECT DISTINCT load_id, request_merchant, product_sku,
    nullif(period_days, 0) || 'days' AS since_period
FROM delivered_products LEFT JOIN load_runs USING (load_id)
WHERE product_sku <> '' AND coalesce(include_ratings, true)
