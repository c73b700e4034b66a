SELECT *,
    if(null_urls + bad_service_ratings + future_updates + null_skus + bad_product_ratings = 0,
        'pass', 'error') AS status
FROM (
    SELECT load_id, request_merchant, count(*) AS deliveries, count(*) - count(url) AS null_urls,
        count(*) FILTER (service.rating.rating NOT BETWEEN 1 AND 5) AS bad_service_ratings,
        count(*) FILTER (timezone('UTC', last_updated_date)::DATE
            > timezone('UTC', fetched_at)::DATE)
            AS future_updates,
        coalesce(sum(nameless), 0)::BIGINT AS null_skus,
        coalesce(sum(off_scale), 0)::BIGINT AS bad_product_ratings
    FROM review_docs
    LEFT JOIN (
        SELECT delivery_id, count(*) - count(product_sku) AS nameless,
            count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS off_scale
        FROM delivered_products GROUP BY delivery_id
    ) USING (delivery_id)
    GROUP BY load_id, request_merchant
)
