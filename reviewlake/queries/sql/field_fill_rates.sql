SELECT load_id, row_count, column_name, filled_rows, filled_rows / row_count AS fill_rate,
    fill_rate - lag(fill_rate) OVER (PARTITION BY column_name, load_id IS NULL ORDER BY load_id)
        AS fill_rate_change
FROM (
    SELECT * FROM (
        UNPIVOT (
            SELECT _load_id AS load_id, count(*) AS row_count, count(COLUMNS('^[a-z].*'))
            FROM bronze_reviews GROUP BY _load_id
        ) ON * EXCLUDE (load_id, row_count) INTO NAME column_name VALUE filled_rows
    )
    UNION ALL
    SELECT * REPLACE ('products__' || column_name AS column_name) FROM (
        UNPIVOT (
            SELECT _load_id AS load_id, count(*) AS row_count, count(COLUMNS('^[a-z].*'))
            FROM bronze_review_products
            LEFT JOIN (SELECT _row_id AS _parent_id, _load_id FROM bronze_reviews) USING (_parent_id)
            GROUP BY _load_id
        ) ON * EXCLUDE (load_id, row_count) INTO NAME column_name VALUE filled_rows
    )
)
