WITH winners AS (
    SELECT *, coalesce(merchant__identifier, 'unknown') = request_merchant AS own
    FROM page_reviews WHERE url IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY request_merchant, url ORDER BY load_id DESC, fetch_id DESC, review_idx DESC
    ) = 1
), items AS (
    SELECT p.*, own FROM page_products AS p JOIN winners USING (fetch_id, review_idx)
), ratings AS (
    SELECT * FROM page_answers WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_merchant, sku ORDER BY arrival DESC) = 1
), failing AS (
    SELECT request_merchant FROM items
    WHERE product__sku IS NULL OR rating__rating NOT BETWEEN 1 AND 5
    UNION
    SELECT request_merchant FROM ratings WHERE rating NOT BETWEEN 1 AND 5
    UNION
    SELECT request_merchant FROM winners
    WHERE own AND (service__rating__rating NOT BETWEEN 1 AND 5
        OR last_updated_date >= TIMESTAMPTZ '2025-03-27 00:00:00+00')
), verdicts AS (
    SELECT DISTINCT request_merchant, request_merchant NOT IN (FROM failing) AS passed
    FROM judged_pages WHERE reason IS NULL
), places AS (
    SELECT request_merchant, product__sku, count(DISTINCT service__id) AS review_count,
        row_number() OVER (
            PARTITION BY request_merchant
            ORDER BY count(DISTINCT service__id) DESC,
                round(avg(rating__rating) * 100) DESC NULLS LAST, product__sku NULLS LAST
        ) AS place
    FROM items WHERE own GROUP BY request_merchant, product__sku
)
SELECT v.request_merchant, passed, coalesce(place, 0)::INT AS place,
    product__sku AS product_sku, review_count
FROM verdicts AS v
LEFT JOIN places AS p ON p.request_merchant = v.request_merchant AND passed AND place <= 5
