SELECT * FROM page_products SEMI JOIN winning_page_reviews USING (fetch_id, review_idx)
