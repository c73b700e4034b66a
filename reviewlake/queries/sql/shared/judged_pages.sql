SELECT *,
    CASE
        WHEN http_status IS NULL THEN 'transport_error'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN json_type(doc, '$.reviews') IS DISTINCT FROM 'ARRAY' THEN 'no_reviews'
    END AS reason,
    CASE WHEN json_type(doc, '$.summary.meta.pages') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.summary.meta.pages' AS BIGINT) END AS total
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM review_pages)
