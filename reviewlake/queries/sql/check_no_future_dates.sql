SELECT _row_id, review_id, last_updated_date, DATE '2025-01-01' AS today
FROM staged_reviews WHERE last_updated_date >= TIMESTAMPTZ '2025-01-02 00:00:00+00'
