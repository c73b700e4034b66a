SELECT response_id, load_id, request_merchant, request_sku, outcome,
    if(outcome = 'ok', json_array_length(doc, '$.products'), 0)::BIGINT AS answers
FROM judged_responses
