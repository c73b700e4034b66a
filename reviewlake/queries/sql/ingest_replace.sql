SELECT * FROM landed_inventory
