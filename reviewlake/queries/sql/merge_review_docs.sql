SELECT url, delivery_id, if(reviews_removed = 0, 'insert', 'update') AS action, reviews_removed,
    (SELECT count(*) FROM stored_products WHERE url = w.url) AS products_removed,
    coalesce(len(products), 0) AS products_stored,
    (
        SELECT count(DISTINCT product_sku)
        FROM stored_products ANTI JOIN winning_delivered_products USING (url, product_sku)
        WHERE url = w.url
    ) AS skus_withdrawn
FROM (
    SELECT *, (SELECT count(*) FROM bronze_reviews WHERE url = d.url) AS reviews_removed
    FROM winning_deliveries AS d
) AS w
