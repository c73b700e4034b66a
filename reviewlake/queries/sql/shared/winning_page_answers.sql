SELECT * FROM page_answers
WHERE sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY arrival DESC) = 1
