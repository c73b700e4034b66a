SELECT * EXCLUDE (item),
    CASE WHEN json_type(item, '$.sku') = 'VARCHAR'
        THEN item ->> '$.sku' END AS sku,
    CASE WHEN json_type(item, '$.title') = 'VARCHAR'
        THEN item ->> '$.title' END AS title,
    CASE WHEN json_type(item, '$.average_rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (item ->> '$.average_rating')::DOUBLE END AS average_rating,
    CASE WHEN json_type(item, '$.review_text') = 'VARCHAR'
        THEN item ->> '$.review_text' END AS review_text,
    CASE
        WHEN json_type(item, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (item ->> '$.rating')::DOUBLE
        WHEN json_type(item, '$.rating.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (item ->> '$.rating.rating')::DOUBLE
    END AS rating,
    (load_id, response_id, answer_idx) AS arrival
FROM (
    SELECT * EXCLUDE (doc, body, items),
        (generate_subscripts(items, 1) - 1)::INT AS answer_idx, unnest(items) AS item
    FROM (SELECT *, doc -> '$.products[*]' AS items FROM judged_responses WHERE outcome = 'ok')
)
