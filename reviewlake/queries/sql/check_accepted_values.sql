SELECT column_name, bad_value, count(*) AS row_count
FROM (
    SELECT 'rating__rating' AS column_name, rating__rating AS bad_value FROM bronze_review_products
    UNION ALL
    SELECT 'service_rating', service_rating FROM staged_reviews
)
WHERE bad_value NOT BETWEEN 1 AND 5
GROUP BY ALL
