SELECT * FROM clean_sales_orders
