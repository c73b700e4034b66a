WITH winners AS (
    SELECT load_id, url, last_updated_date,
        (
            id, merchant.identifier, customer.display_name, service.id, service.rating.rating,
            service.rating.min, service.rating.max, service.created_at, service.moderation_status,
            service.feedback_verification_state, service.helpful_votes, locale, last_updated_date,
            list_transform(coalesce(products, []), lambda p:
                (p.product.sku, p.product.title, p.rating.rating, p.review, p.created_at))
        ) AS content
    FROM review_docs WHERE url IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY load_id, url)
), compared AS (
    SELECT load_id, last_updated_date < lag(last_updated_date) OVER loads AS older,
        CASE
            WHEN lag(load_id) OVER loads IS NULL THEN 'inserted'
            WHEN content IS DISTINCT FROM lag(content) OVER loads THEN 'changed'
            ELSE 'unchanged'
        END AS effect
    FROM winners WINDOW loads AS (PARTITION BY url ORDER BY load_id)
)
SELECT load_id, deliveries, keyless, deliveries - keyless - count(effect) AS superseded,
    count(*) FILTER (effect = 'inserted') AS inserted,
    count(*) FILTER (effect = 'changed') AS changed,
    count(*) FILTER (effect = 'unchanged') AS unchanged,
    count(*) FILTER (effect = 'changed' AND older) AS stale
FROM (
    SELECT load_id, count(*) AS deliveries, count(*) - count(url) AS keyless
    FROM review_docs GROUP BY load_id
)
LEFT JOIN compared USING (load_id)
GROUP BY load_id, deliveries, keyless
