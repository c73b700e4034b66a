WITH valid AS (
    SELECT * FROM review_docs JOIN load_runs USING (load_id)
    WHERE write_mode IN ('merge', 'replace', 'append')
)
SELECT delivery_id, load_id, url, service.rating.rating AS service_rating,
    coalesce(len(products), 0) AS product_rows
FROM valid AS d
WHERE NOT (write_mode = 'merge' AND url IS NULL)
    AND NOT EXISTS (SELECT 1 FROM valid WHERE write_mode = 'replace' AND load_id > d.load_id)
    AND NOT EXISTS (
        SELECT 1 FROM valid
        WHERE write_mode = 'merge' AND url = d.url
            AND (load_id > d.load_id OR (load_id = d.load_id AND delivery_id > d.delivery_id))
    )
