WITH valid AS (
    SELECT * FROM load_runs WHERE write_mode IN ('merge', 'replace', 'append')
        AND load_id IN (SELECT load_id FROM review_pages)
), latest AS (
    SELECT * FROM judged_pages WHERE reason IS NULL
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY load_id, listing_id, page)
), reviews AS (
    SELECT r.*, write_mode, (load_id, r.fetch_id, review_idx) AS arrival
    FROM latest AS p
    JOIN latest AS opening USING (load_id, listing_id)
    JOIN valid USING (load_id)
    JOIN page_reviews AS r USING (load_id)
    WHERE r.fetch_id = p.fetch_id AND opening.page = 1
        AND p.page BETWEEN 1 AND least(coalesce(opening.total, 1), max_pages)
        AND (since_date IS NULL OR timezone('UTC', service__created_at)::DATE >= since_date)
        AND (until_date IS NULL OR timezone('UTC', service__created_at)::DATE <= until_date)
), ratings AS (
    SELECT * FROM answers JOIN valid USING (load_id)
    SEMI JOIN (
        SELECT load_id, request_merchant, product__sku AS request_sku
        FROM page_products SEMI JOIN reviews USING (fetch_id, review_idx) WHERE product__sku <> ''
    ) USING (load_id, request_merchant, request_sku)
    WHERE include_ratings AND (coalesce(period_days, 0) = 0 OR since_period = period_days || 'days')
), kept_reviews AS (
    SELECT * FROM reviews AS r
    WHERE load_id >= ALL (SELECT load_id FROM valid WHERE write_mode = 'replace')
        AND (url IS NOT NULL OR write_mode <> 'merge')
        AND NOT EXISTS (
            FROM reviews WHERE write_mode = 'merge' AND url = r.url AND arrival > r.arrival
        )
), kept_products AS (
    SELECT * FROM page_products SEMI JOIN kept_reviews USING (fetch_id, review_idx)
), kept_ratings AS (
    SELECT * FROM ratings AS r
    WHERE load_id >= ALL (SELECT load_id FROM valid WHERE write_mode = 'replace'
        AND include_ratings)
        AND (sku IS NOT NULL OR write_mode <> 'merge')
        AND NOT EXISTS (
            FROM ratings WHERE write_mode = 'merge' AND sku = r.sku AND arrival > r.arrival
        )
)
SELECT 'reviews' AS table_name, load_id, url, NULL::INT AS list_idx,
    NULL::VARCHAR AS sku, service__rating__rating::DOUBLE AS rating
FROM kept_reviews
UNION ALL
SELECT 'reviews__products', load_id, url, list_idx, product__sku, rating__rating FROM kept_products
UNION ALL
SELECT 'product_ratings', load_id, NULL, NULL, sku, rating FROM kept_ratings
