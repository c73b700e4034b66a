SELECT p.*, c._row_id AS catalog_row_id, c.rating AS catalog_value
FROM stored_products AS p
LEFT JOIN bronze_product_ratings AS c ON c.sku = p.product_sku
WHERE merchant_id = 'quillmoss-gifts'
