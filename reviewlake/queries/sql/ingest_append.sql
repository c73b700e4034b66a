SELECT * FROM stored_inventory UNION ALL SELECT * FROM landed_inventory
