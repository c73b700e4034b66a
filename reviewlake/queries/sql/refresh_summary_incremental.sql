WITH marked AS (
    SELECT merchant_id, product_sku, service_id, rating, created_at,
        if(EXISTS (SELECT 1 FROM review_docs WHERE url = p.url), 'removed', 'kept') AS fate
    FROM stored_products AS p
    UNION ALL
    SELECT merchant_id, product_sku, service_id, rating, created_at, 'added'
    FROM winning_delivered_products
)
SELECT merchant_id, product_sku, count(DISTINCT service_id) AS review_count,
    round(avg(rating) * 100) / 100 AS avg_product_review_rating,
    count(*) FILTER (rating >= 4) AS positive_reviews,
    count(*) FILTER (rating <= 2) AS negative_reviews,
    max(created_at) AS latest_review_date, bool_or(touched) AS refreshed
FROM (
    SELECT *, bool_or(fate <> 'kept') OVER (PARTITION BY merchant_id, product_sku) AS touched
    FROM marked
)
WHERE fate <> 'removed'
GROUP BY merchant_id, product_sku
