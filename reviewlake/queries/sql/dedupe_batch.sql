SELECT load_id, url, delivery_id, service.rating.rating AS service_rating, last_updated_date,
    coalesce(len(products), 0) AS product_rows, count(*) OVER same_url AS copies
FROM review_docs
WHERE url IS NOT NULL
WINDOW same_url AS (PARTITION BY load_id, url)
QUALIFY delivery_id = max(delivery_id) OVER same_url
