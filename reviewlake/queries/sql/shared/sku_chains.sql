WITH RECURSIVE last_answered AS (
    SELECT request_merchant, request_sku, first(sku ORDER BY answer_idx) AS next_sku,
        count(*) FILTER (sku = request_sku) AS confirmations
    FROM answers GROUP BY request_merchant, request_sku, load_id, response_id
    QUALIFY row_number() OVER (
        PARTITION BY request_merchant, request_sku ORDER BY load_id DESC, response_id DESC
    ) = 1
), links AS (
    SELECT request_merchant, request_sku, next_sku
    FROM last_answered WHERE next_sku <> '' AND confirmations = 0
), walks(request_merchant, request_sku, reached, visited) AS (
    SELECT request_merchant, request_sku, next_sku, [request_sku] FROM links
    UNION ALL
    SELECT w.request_merchant, w.request_sku, l.next_sku, list_append(visited, reached)
    FROM walks AS w
    JOIN links AS l ON l.request_merchant = w.request_merchant AND l.request_sku = reached
    WHERE NOT list_contains(visited, reached)
), ends AS (
    SELECT w.request_merchant, w.request_sku, reached AS final_sku, len(visited) AS hops
    FROM walks AS w
    ANTI JOIN links AS l ON l.request_merchant = w.request_merchant AND l.request_sku = reached
)
SELECT * FROM links LEFT JOIN ends USING (request_merchant, request_sku)
