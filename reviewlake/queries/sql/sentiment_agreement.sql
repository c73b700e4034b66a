SELECT *, row_count / sum(row_count) OVER (PARTITION BY review_locale, rating_label) AS share
FROM (
    SELECT review_locale,
        if(rating >= 4, 'positive', if(rating = 3, 'neutral', 'negative')) AS rating_label,
        coalesce(side, 'neutral') AS keyword_label, count(*) AS row_count
    FROM stored_products LEFT JOIN first_keywords USING (_row_id)
    WHERE rating IS NOT NULL AND review IS NOT NULL
    GROUP BY ALL
)
