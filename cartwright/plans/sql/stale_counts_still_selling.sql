SELECT product_id, warehouse_country, country_clean, stock_quantity, last_stock_dt, sales
FROM stock_sales WHERE last_stock_dt <= DATE '2023-06-30' AND sales > 0
