SELECT *,
    CASE WHEN json_type(item, '$.product.sku') = 'VARCHAR'
        THEN item ->> '$.product.sku' END AS product__sku,
    CASE WHEN json_type(item, '$.product.title') = 'VARCHAR'
        THEN item ->> '$.product.title' END AS product__title,
    CASE WHEN json_type(item, '$.rating.rating') LIKE '%BIGINT'
        THEN try_cast(item ->> '$.rating.rating' AS BIGINT) END AS rating__rating,
    CASE WHEN json_type(item, '$.review') = 'VARCHAR'
        THEN item ->> '$.review' END AS review,
    CASE WHEN (item ->> '$.created_at') SIMILAR TO '.{10}T.{8,}(Z|[+-][0-9:]+)'
        THEN try_cast(item ->> '$.created_at' AS TIMESTAMPTZ) END AS created_at
FROM (
    SELECT * EXCLUDE (doc, items),
        (generate_subscripts(items, 1) - 1)::INT AS list_idx, unnest(items) AS item
    FROM (SELECT *, doc -> '$.products[*]' AS items FROM page_reviews)
)
