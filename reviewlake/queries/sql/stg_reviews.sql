SELECT * FROM staged_reviews
