SELECT merchant_id, review_locale, count(*) AS review_rows,
    count(DISTINCT service__id) AS review_count, avg(service__rating__rating) AS avg_service_rating,
    count(*) FILTER (service__rating__rating >= 4) AS positive_reviews,
    count(*) FILTER (service__rating__rating <= 2) AS negative_reviews,
    count(*) - count(nullif(service__feedback_verification_state, 'unverified'))
        AS unverified_reviews,
    count(*) - count(nullif(service__moderation_status, 'unmoderated')) AS unmoderated_reviews,
    coalesce(sum(service__helpful_votes), 0)::BIGINT AS helpful_votes
FROM (
    SELECT *, coalesce(merchant__identifier, 'unknown') AS merchant_id,
        unnest([coalesce(locale, 'en_GB'), NULL]) AS review_locale
    FROM bronze_reviews
)
GROUP BY merchant_id, review_locale
