WITH measured AS (
    SELECT is_new, merchant_id, product_sku, count(DISTINCT service_id) AS reviews,
        round(avg(rating) * 100) / 100 AS average,
        CASE sign(count(*) FILTER (rating >= 4) - count(*) FILTER (rating <= 2))
            WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS overall_sentiment
    FROM (
        SELECT false AS is_new, merchant_id, product_sku, service_id, rating FROM stored_products
        UNION ALL
        SELECT true, merchant_id, product_sku, service_id, rating
        FROM stored_products ANTI JOIN review_docs USING (url)
        UNION ALL
        SELECT true, merchant_id, product_sku, service_id, rating FROM winning_delivered_products
    )
    GROUP BY ALL
)
SELECT coalesce(a.merchant_id, b.merchant_id) AS merchant_id,
    coalesce(a.product_sku, b.product_sku) AS product_sku,
    if(a.reviews IS NULL, 'new', if(b.reviews IS NULL, 'withdrawn', 'changed')) AS change,
    a.reviews AS old_review_count, b.reviews AS new_review_count,
    a.average AS old_avg_product_review_rating, b.average AS new_avg_product_review_rating,
    a.overall_sentiment AS old_overall_sentiment, b.overall_sentiment AS new_overall_sentiment
FROM (FROM measured WHERE NOT is_new) AS a
FULL JOIN (FROM measured WHERE is_new) AS b
    ON a.merchant_id = b.merchant_id AND a.product_sku IS NOT DISTINCT FROM b.product_sku
WHERE (a.reviews, a.average, a.overall_sentiment)
    IS DISTINCT FROM (b.reviews, b.average, b.overall_sentiment)
