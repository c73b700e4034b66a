SELECT *,
    CASE
        WHEN http_status IS NULL THEN 'transport_error'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN json_array_length(doc, '$.products') > 0 THEN 'ok'
        ELSE 'empty'
    END AS outcome
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM rating_responses)
