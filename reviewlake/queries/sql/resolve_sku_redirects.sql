SELECT * FROM sku_chains
