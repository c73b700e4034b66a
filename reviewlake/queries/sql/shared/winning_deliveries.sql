SELECT * FROM review_docs
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY load_id DESC, delivery_id DESC) = 1
