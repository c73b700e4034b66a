SELECT merchant_id, product_sku, max(p.title) AS product_title,
    count(DISTINCT service_id) AS review_count,
    round(avg(p.rating) * 100) / 100 AS avg_product_review_rating,
    round(avg(service_rating) * 100) / 100 AS avg_service_rating,
    max(c.rating) AS catalog_rating,
    round((avg(p.rating) - max(c.rating)) * 100) / 100 + 0.0 AS rating_delta,
    CASE sign(count(*) FILTER (p.rating >= 4) - count(*) FILTER (p.rating <= 2))
        WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS overall_sentiment
FROM winning_delivered_products AS p
LEFT JOIN merchant_catalogs AS c ON c.request_merchant = merchant_id AND c.sku = product_sku
GROUP BY merchant_id, product_sku
