SELECT product_id, country_clean, stock_quantity, sales, inventory_status FROM stock_status
