WITH RECURSIVE nodes(load_id, keys, node) AS (
    SELECT load_id, []::VARCHAR[], doc FROM page_reviews
    UNION ALL
    SELECT load_id, if(json_type(node) = 'OBJECT', list_append(keys, child.key), keys), child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
), scalars AS (
    SELECT load_id, array_to_string(keys, '__') AS field_path, json_type(node) AS kind,
        node ->> '$' AS text
    FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL') AND len(keys) > 0
)
SELECT field_path,
    CASE
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(text SIMILAR TO '.{10}T.{8,}(Z|[+-][0-9:]+)'
            AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(*) AS value_count, min(load_id) AS first_load_id
FROM scalars GROUP BY field_path
