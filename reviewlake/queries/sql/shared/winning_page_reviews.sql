SELECT * FROM page_reviews
WHERE url IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY url ORDER BY load_id DESC, fetch_id DESC, review_idx DESC
) = 1
