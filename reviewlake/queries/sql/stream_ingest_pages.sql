SELECT url, load_id, fetch_id, merchant__identifier, service__id, service__rating__rating,
    service__helpful_votes, last_updated_date, product_rows
FROM winning_page_reviews
