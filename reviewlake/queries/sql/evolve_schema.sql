SELECT fetch_id, review_idx, load_id, url,
    CASE WHEN json_type(doc, '$.channel') = 'VARCHAR'
        THEN doc ->> '$.channel' END AS channel,
    CASE WHEN json_type(doc, '$.service.reply.author') = 'VARCHAR'
        THEN doc ->> '$.service.reply.author' END AS service__reply__author,
    CASE WHEN json_type(doc, '$.service.reply.resolved') = 'BOOLEAN'
        THEN (doc ->> '$.service.reply.resolved')::BOOLEAN END AS service__reply__resolved,
    CASE WHEN (doc ->> '$.service.reply.created_at') SIMILAR TO '.{10}T.{8,}(Z|[+-][0-9:]+)'
        THEN try_cast(doc ->> '$.service.reply.created_at' AS TIMESTAMPTZ) END
            AS service__reply__created_at,
    coalesce(media, 0)::BIGINT AS media_rows
FROM page_reviews
LEFT JOIN (
    SELECT fetch_id, review_idx, sum(json_array_length(item, '$.media')) AS media
    FROM page_products GROUP BY ALL
) USING (fetch_id, review_idx)
