SELECT delivery_id, concat_ws(':', 'delivery', load_id, delivery_id, 0) AS _row_id,
    load_id AS _load_id, url, id, merchant.identifier AS merchant__identifier,
    customer.display_name AS customer__display_name, service.id AS service__id,
    service.rating.rating AS service__rating__rating, service.rating.min AS service__rating__min,
    service.rating.max AS service__rating__max, service.created_at AS service__created_at,
    service.moderation_status AS service__moderation_status,
    service.feedback_verification_state AS service__feedback_verification_state,
    service.helpful_votes AS service__helpful_votes, locale, last_updated_date
FROM review_docs
