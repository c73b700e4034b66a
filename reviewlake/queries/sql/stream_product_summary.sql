SELECT merchant_id, product_sku, max(title) AS product_title,
    count(DISTINCT service_id) AS review_count,
    round(avg(rating) * 100) / 100 AS avg_product_review_rating,
    count(*) FILTER (rating >= 4) AS positive_reviews,
    count(*) FILTER (rating <= 2) AS negative_reviews,
    max(created_at) AS latest_review_date
FROM winning_delivered_products GROUP BY ALL
