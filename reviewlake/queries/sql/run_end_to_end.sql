SELECT product__sku AS product_sku, max(product__title) AS product_title,
    count(DISTINCT service__id) AS review_count,
    round(avg(rating__rating) * 100) / 100 AS avg_product_review_rating,
    max(a.rating) AS catalog_rating,
    round((avg(rating__rating) - max(a.rating)) * 100) / 100 + 0.0 AS rating_delta,
    CASE sign(count(*) FILTER (rating__rating >= 4) - count(*) FILTER (rating__rating <= 2))
        WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS overall_sentiment
FROM winning_page_products LEFT JOIN winning_page_answers AS a ON a.sku = product__sku
WHERE merchant__identifier = 'quillmoss-gifts'
GROUP BY product__sku
