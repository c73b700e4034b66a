WITH newest_first AS (
    SELECT request_merchant, request_sku AS product_sku, outcome,
        row_number() OVER (
            PARTITION BY request_merchant, request_sku ORDER BY load_id DESC, response_id DESC
        ) AS age
    FROM judged_responses
), states AS (
    SELECT request_merchant, product_sku, arg_min(outcome, age) AS last_outcome,
        coalesce(min(age) FILTER (outcome IN ('ok', 'empty')) - 1, count(*)) AS failures
    FROM newest_first GROUP BY ALL
)
SELECT request_merchant, product_sku, count(*) AS mentions,
    coalesce(last_outcome, 'never_asked') AS reason, coalesce(failures, 0) AS failed_attempts
FROM delivered_products LEFT JOIN states USING (request_merchant, product_sku)
WHERE product_sku <> '' AND coalesce(failures, 1) > 0
GROUP BY ALL
