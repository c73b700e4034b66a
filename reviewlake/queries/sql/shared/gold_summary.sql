SELECT merchant_id, product_sku, max(title) AS product_title,
    count(DISTINCT service_id) AS review_count,
    round(avg(rating) * 100) / 100 AS avg_product_review_rating,
    round(avg(service_rating) * 100) / 100 AS avg_service_rating,
    max(catalog_value) AS catalog_rating,
    round((avg(rating) - max(catalog_value)) * 100) / 100 + 0.0 AS rating_delta,
    max(created_at) AS latest_review_date, min(created_at) AS first_review_date,
    count(review) AS reviews_with_text,
    count(*) FILTER (rating <= 2) AS negative_reviews,
    count(*) FILTER (rating >= 4) AS positive_reviews,
    CASE sign(count(*) FILTER (rating >= 4) - count(*) FILTER (rating <= 2))
        WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS overall_sentiment
FROM rated_products
GROUP BY merchant_id, product_sku
