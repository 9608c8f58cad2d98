SELECT DISTINCT 'country' AS column_name, country AS value FROM sales_orders
UNION ALL SELECT DISTINCT 'status', status FROM sales_orders
UNION ALL SELECT DISTINCT 'country_clean', country_clean FROM clean_sales_orders
UNION ALL SELECT DISTINCT 'status_clean', status_clean FROM clean_sales_orders
UNION ALL SELECT DISTINCT 'category', category FROM products
UNION ALL SELECT DISTINCT 'sub_category', sub_category FROM products
UNION ALL SELECT DISTINCT 'warehouse_country', warehouse_country FROM inventory
UNION ALL SELECT DISTINCT 'inventory_country_clean', country_clean FROM clean_inventory
