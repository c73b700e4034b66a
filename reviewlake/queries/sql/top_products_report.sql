SELECT place, product_sku, product_title, review_count, avg_product_review_rating
FROM ranked_products WHERE merchant_id = 'quillmoss-gifts' AND place <= 5
