SELECT sku, count(*) AS merchants, winning_merchant, winning_rating,
    min(rating) AS min_rating, max(rating) AS max_rating,
    count(*) FILTER (rating IS DISTINCT FROM winning_rating) AS merchants_overwritten
FROM (
    SELECT *, first_value(request_merchant) OVER newest_first AS winning_merchant,
        first_value(rating) OVER newest_first AS winning_rating
    FROM merchant_catalogs WINDOW newest_first AS (PARTITION BY sku ORDER BY arrival DESC)
)
GROUP BY sku, winning_merchant, winning_rating HAVING count(*) > 1
