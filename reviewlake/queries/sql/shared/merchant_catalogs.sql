SELECT * FROM answers
WHERE sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_merchant, sku ORDER BY arrival DESC) = 1
