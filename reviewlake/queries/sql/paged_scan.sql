SELECT p.listing_id, p.page, p.fetch_id, r.review_idx, r.url
FROM last_readable_pages AS p
JOIN last_readable_pages AS opening ON opening.listing_id = p.listing_id AND opening.page = 1
LEFT JOIN load_runs AS l ON l.load_id = opening.load_id
JOIN page_reviews AS r ON r.fetch_id = p.fetch_id
WHERE p.page >= 1 AND p.page <= coalesce(opening.total, 1) AND p.page <= coalesce(l.max_pages, 1)
