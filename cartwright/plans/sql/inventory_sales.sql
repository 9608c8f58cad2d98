SELECT product_id, country_clean, stock_quantity, sales FROM stock_sales
