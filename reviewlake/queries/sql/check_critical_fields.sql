SELECT _row_id, url AS review_id, merchant__identifier AS merchant_id,
    service__rating__min AS rating_min, service__rating__max AS rating_max,
    service__moderation_status AS moderation_status,
    service__feedback_verification_state AS verification_state,
    service__helpful_votes AS helpful_votes, locale AS review_locale
FROM bronze_reviews
WHERE merchant_id || rating_min || rating_max || moderation_status || verification_state
    || helpful_votes || review_locale IS NULL
