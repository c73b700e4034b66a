SELECT fetch_id, review_idx, * EXCLUDE (fetch_id, review_idx, request_merchant, doc)
FROM page_reviews
