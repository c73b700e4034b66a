SELECT _row_id, keyword,
    CASE
        WHEN rating__rating >= 4 THEN 'positive'
        WHEN rating__rating = 3 THEN 'neutral'
        WHEN rating__rating < 3 THEN 'negative'
        ELSE coalesce(side, 'neutral')
    END AS category,
    CASE
        WHEN rating__rating IS NOT NULL THEN 'rating'
        WHEN keyword IS NOT NULL THEN 'keyword'
        ELSE 'default'
    END AS decided_by
FROM bronze_review_products LEFT JOIN first_keywords USING (_row_id)
