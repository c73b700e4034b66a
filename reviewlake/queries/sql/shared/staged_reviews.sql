SELECT url AS review_id, service__id AS service_id, service__rating__rating AS service_rating,
    service__created_at AS created_at, last_updated_date, _load_id, _row_id,
    merchant__identifier AS merchant_id,
    coalesce(service__rating__min, 1) AS rating_min,
    coalesce(service__rating__max, 5) AS rating_max,
    coalesce(service__moderation_status, 'unmoderated') AS moderation_status,
    coalesce(service__feedback_verification_state, 'unverified') AS verification_state,
    coalesce(service__helpful_votes, 0) AS helpful_votes,
    coalesce(locale, 'en_GB') AS review_locale
FROM bronze_reviews
WHERE merchant__identifier = 'quillmoss-gifts'
