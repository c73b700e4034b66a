SELECT * FROM (
    SELECT fetch_id, load_id, listing_id, page, reason,
        bool_or(reason IS NULL) OVER (PARTITION BY listing_id, page) AS recovered
    FROM judged_pages
)
WHERE reason IS NOT NULL
