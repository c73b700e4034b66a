SELECT *,
    CASE WHEN json_type(doc, '$.url') = 'VARCHAR'
        THEN doc ->> '$.url' END AS url,
    CASE WHEN json_type(doc, '$.id') = 'VARCHAR'
        THEN doc ->> '$.id' END AS id,
    CASE WHEN json_type(doc, '$.merchant.identifier') = 'VARCHAR'
        THEN doc ->> '$.merchant.identifier' END AS merchant__identifier,
    CASE WHEN json_type(doc, '$.customer.display_name') = 'VARCHAR'
        THEN doc ->> '$.customer.display_name' END AS customer__display_name,
    CASE WHEN json_type(doc, '$.service.id') = 'VARCHAR'
        THEN doc ->> '$.service.id' END AS service__id,
    CASE WHEN json_type(doc, '$.service.rating.rating') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.service.rating.rating' AS BIGINT) END AS service__rating__rating,
    CASE WHEN json_type(doc, '$.service.rating.min') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.service.rating.min' AS BIGINT) END AS service__rating__min,
    CASE WHEN json_type(doc, '$.service.rating.max') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.service.rating.max' AS BIGINT) END AS service__rating__max,
    CASE WHEN (doc ->> '$.service.created_at') SIMILAR TO '.{10}T.{8,}(Z|[+-][0-9:]+)'
        THEN try_cast(doc ->> '$.service.created_at' AS TIMESTAMPTZ) END AS service__created_at,
    CASE WHEN json_type(doc, '$.service.moderation_status') = 'VARCHAR'
        THEN doc ->> '$.service.moderation_status' END AS service__moderation_status,
    CASE WHEN json_type(doc, '$.service.feedback_verification_state') = 'VARCHAR'
        THEN doc ->> '$.service.feedback_verification_state' END
            AS service__feedback_verification_state,
    CASE WHEN json_type(doc, '$.service.helpful_votes') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.service.helpful_votes' AS BIGINT) END AS service__helpful_votes,
    CASE WHEN json_type(doc, '$.locale') = 'VARCHAR'
        THEN doc ->> '$.locale' END AS locale,
    CASE WHEN (doc ->> '$.last_updated_date') SIMILAR TO '.{10}T.{8,}(Z|[+-][0-9:]+)'
        THEN try_cast(doc ->> '$.last_updated_date' AS TIMESTAMPTZ) END AS last_updated_date,
    coalesce(json_array_length(doc, '$.products'), 0)::BIGINT AS product_rows
FROM (
    SELECT fetch_id, load_id, request_merchant,
        (generate_subscripts(docs, 1) - 1)::INT AS review_idx, unnest(docs) AS doc
    FROM (SELECT *, doc -> '$.reviews[*]' AS docs FROM judged_pages WHERE reason IS NULL)
)
