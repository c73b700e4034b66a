SELECT url, product_sku, max(c.rating) AS catalog_rating
FROM delivered_products AS p JOIN bronze_product_ratings AS c ON c.sku = p.product_sku
WHERE url IS NOT NULL AND p.rating <= 2
GROUP BY url, product_sku HAVING max(c.rating) >= 4
