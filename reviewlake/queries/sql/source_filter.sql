SELECT fetch_id, review_idx, load_id, url, service__created_at AS created_at
FROM page_reviews LEFT JOIN load_runs USING (load_id)
WHERE request_merchant = 'quillmoss-gifts'
    AND (since_date IS NULL OR timezone('UTC', service__created_at)::DATE >= since_date)
    AND (until_date IS NULL OR timezone('UTC', service__created_at)::DATE <= until_date)
