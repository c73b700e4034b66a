SELECT * FROM delivered_products SEMI JOIN winning_deliveries USING (delivery_id)
