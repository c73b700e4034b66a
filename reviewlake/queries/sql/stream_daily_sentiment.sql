SELECT request_merchant, timezone('UTC', service.created_at)::DATE AS review_day,
    count(*) AS deliveries,
    count(*) FILTER (service.rating.rating >= 4) AS positive_reviews,
    count(*) FILTER (service.rating.rating <= 2) AS negative_reviews,
    avg(service.rating.rating) AS avg_service_rating,
    count(*) FILTER (fetched_at > service.created_at + INTERVAL 168 HOURS) AS late_deliveries
FROM review_docs WHERE service.created_at IS NOT NULL GROUP BY ALL
