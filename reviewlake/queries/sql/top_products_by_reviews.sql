SELECT merchant_id, product_sku, product_title, review_count, avg_product_review_rating,
    catalog_rating, overall_sentiment, positive_reviews, negative_reviews, latest_review_date
FROM gold_summary
ORDER BY review_count DESC, product_sku NULLS LAST
LIMIT 5
