WITH found AS (
    SELECT fetch_id, review_idx, NULL::INT AS list_idx, path, json_extract(doc, '$.' || path)
        AS node
    FROM page_reviews, unnest(['service.rating.rating', 'service.rating.min', 'service.rating.max',
        'service.helpful_votes', 'service.created_at', 'last_updated_date']) AS fields(path)
    UNION ALL
    SELECT fetch_id, review_idx, list_idx, 'products.' || path, json_extract(item, '$.' || path)
    FROM page_products, unnest(['rating.rating', 'created_at']) AS fields(path)
)
SELECT fetch_id, review_idx, list_idx, replace(path, '.', '__') AS field_path,
    CASE
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(node))
    END AS found_kind
FROM found
WHERE json_type(node) <> 'NULL' AND NOT if(
    path LIKE '%created_at' OR path = 'last_updated_date',
    (node ->> '$') SIMILAR TO '.{10}T.{8,}(Z|[+-][0-9:]+)'
        AND try_cast(node ->> '$' AS TIMESTAMPTZ) IS NOT NULL,
    json_type(node) LIKE '%BIGINT' AND try_cast(node ->> '$' AS BIGINT) IS NOT NULL
)
