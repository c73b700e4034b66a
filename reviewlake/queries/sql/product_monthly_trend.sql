WITH months AS (
    SELECT merchant_id, product_sku,
        date_trunc('month', timezone('UTC', created_at))::DATE AS review_month,
        count(DISTINCT service_id) AS review_count, avg(rating) AS avg_rating,
        sum(rating) AS stars, count(rating) AS ratings,
        CASE sign(count(*) FILTER (rating >= 4) - count(*) FILTER (rating <= 2))
            WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS overall_sentiment
    FROM stored_products WHERE product_sku <> '' AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT m.merchant_id, m.product_sku, m.review_month, m.review_count, m.avg_rating,
    sum(m.stars) OVER so_far / nullif(sum(m.ratings) OVER so_far, 0) AS running_avg_rating,
    m.avg_rating - earlier.avg_rating AS rating_change, m.overall_sentiment
FROM months AS m
LEFT JOIN months AS earlier ON earlier.merchant_id = m.merchant_id
    AND earlier.product_sku = m.product_sku
    AND earlier.review_month = m.review_month - INTERVAL 1 MONTH
WINDOW so_far AS (PARTITION BY m.merchant_id, m.product_sku ORDER BY m.review_month)
