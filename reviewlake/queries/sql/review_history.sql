WITH flagged AS (
    SELECT url, load_id, delivery_id, fetched_at, service.rating.rating AS service_rating,
        service.moderation_status AS moderation_status,
        lag(delivery_id) OVER arrival IS NULL
            OR service.rating.rating IS DISTINCT FROM lag(service.rating.rating) OVER arrival
            OR service.moderation_status IS DISTINCT
                FROM lag(service.moderation_status) OVER arrival
            AS opens
    FROM review_docs WHERE url IS NOT NULL
    WINDOW arrival AS (PARTITION BY url ORDER BY load_id, delivery_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY url ORDER BY load_id, delivery_id)::INT AS version
    FROM flagged
)
SELECT *, lead(valid_from) OVER (PARTITION BY url ORDER BY version) AS valid_to
FROM (
    SELECT url, version, service_rating, moderation_status, count(*) AS deliveries,
        max(fetched_at) FILTER (opens) AS valid_from
    FROM numbered GROUP BY ALL
)
