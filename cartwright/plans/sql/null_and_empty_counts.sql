SELECT 'sales_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_count, (0)::BIGINT AS empty_count FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE order_date = ''))::BIGINT AS empty_count FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_count, (0)::BIGINT AS empty_count FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE country = ''))::BIGINT AS empty_count FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE status = ''))::BIGINT AS empty_count FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL)::BIGINT AS null_count, (0)::BIGINT AS empty_count FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL)::BIGINT AS null_count, (0)::BIGINT AS empty_count FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'discount_pct' AS column_name, count(*) FILTER (WHERE discount_pct IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE discount_pct = ''))::BIGINT AS empty_count FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL)::BIGINT AS null_count, (0)::BIGINT AS empty_count FROM sales_orders
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_count, (0)::BIGINT AS empty_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE category = ''))::BIGINT AS empty_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'sub_category' AS column_name, count(*) FILTER (WHERE sub_category IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE sub_category = ''))::BIGINT AS empty_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'base_price' AS column_name, count(*) FILTER (WHERE base_price IS NULL)::BIGINT AS null_count, (0)::BIGINT AS empty_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'launch_date' AS column_name, count(*) FILTER (WHERE launch_date IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE launch_date = ''))::BIGINT AS empty_count FROM products
UNION ALL
SELECT 'inventory' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_count, (0)::BIGINT AS empty_count FROM inventory
UNION ALL
SELECT 'inventory' AS table_name, 'warehouse_country' AS column_name, count(*) FILTER (WHERE warehouse_country IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE warehouse_country = ''))::BIGINT AS empty_count FROM inventory
UNION ALL
SELECT 'inventory' AS table_name, 'stock_quantity' AS column_name, count(*) FILTER (WHERE stock_quantity IS NULL)::BIGINT AS null_count, (0)::BIGINT AS empty_count FROM inventory
UNION ALL
SELECT 'inventory' AS table_name, 'last_stock_update' AS column_name, count(*) FILTER (WHERE last_stock_update IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE last_stock_update = ''))::BIGINT AS empty_count FROM inventory
