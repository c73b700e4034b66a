SELECT * FROM judged_pages
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY listing_id, page ORDER BY load_id DESC, fetch_id DESC) = 1
