SELECT delivery_id, list_idx AS _list_idx, parent || '/' || list_idx AS _row_id, parent
    AS _parent_id,
    product_sku AS product__sku, title AS product__title, rating
        AS rating__rating, review, created_at
FROM (SELECT *, concat_ws(':', 'delivery', load_id, delivery_id, 0) AS parent
    FROM delivered_products)
