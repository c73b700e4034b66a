WITH listed AS (
    SELECT _parent_id, product__sku AS sku, min(rating__rating) AS lowest,
        count(*) OVER (PARTITION BY product__sku) AS reviews
    FROM bronze_review_products WHERE _parent_id IS NOT NULL AND product__sku <> ''
    GROUP BY _parent_id, product__sku
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS reviews_together,
    count(*) FILTER (a.lowest <= 2 AND b.lowest <= 2) AS both_negative,
    count(*) / (max(a.reviews) + max(b.reviews) - count(*)) AS overlap
FROM listed AS a JOIN listed AS b ON a._parent_id = b._parent_id AND a.sku < b.sku
GROUP BY a.sku, b.sku HAVING count(*) >= 2
