SELECT 'sales_orders' AS table_name, 'order_id' AS column_name, count(*)::BIGINT AS row_count, count(order_id)::BIGINT AS non_null_count FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_date' AS column_name, count(*)::BIGINT AS row_count, count(order_date)::BIGINT AS non_null_count FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'product_id' AS column_name, count(*)::BIGINT AS row_count, count(product_id)::BIGINT AS non_null_count FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'country' AS column_name, count(*)::BIGINT AS row_count, count(country)::BIGINT AS non_null_count FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'status' AS column_name, count(*)::BIGINT AS row_count, count(status)::BIGINT AS non_null_count FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'quantity' AS column_name, count(*)::BIGINT AS row_count, count(quantity)::BIGINT AS non_null_count FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'unit_price' AS column_name, count(*)::BIGINT AS row_count, count(unit_price)::BIGINT AS non_null_count FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'discount_pct' AS column_name, count(*)::BIGINT AS row_count, count(discount_pct)::BIGINT AS non_null_count FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'ingested_at' AS column_name, count(*)::BIGINT AS row_count, count(ingested_at)::BIGINT AS non_null_count FROM sales_orders
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*)::BIGINT AS row_count, count(product_id)::BIGINT AS non_null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, count(*)::BIGINT AS row_count, count(category)::BIGINT AS non_null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'sub_category' AS column_name, count(*)::BIGINT AS row_count, count(sub_category)::BIGINT AS non_null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'base_price' AS column_name, count(*)::BIGINT AS row_count, count(base_price)::BIGINT AS non_null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'launch_date' AS column_name, count(*)::BIGINT AS row_count, count(launch_date)::BIGINT AS non_null_count FROM products
UNION ALL
SELECT 'inventory' AS table_name, 'product_id' AS column_name, count(*)::BIGINT AS row_count, count(product_id)::BIGINT AS non_null_count FROM inventory
UNION ALL
SELECT 'inventory' AS table_name, 'warehouse_country' AS column_name, count(*)::BIGINT AS row_count, count(warehouse_country)::BIGINT AS non_null_count FROM inventory
UNION ALL
SELECT 'inventory' AS table_name, 'stock_quantity' AS column_name, count(*)::BIGINT AS row_count, count(stock_quantity)::BIGINT AS non_null_count FROM inventory
UNION ALL
SELECT 'inventory' AS table_name, 'last_stock_update' AS column_name, count(*)::BIGINT AS row_count, count(last_stock_update)::BIGINT AS non_null_count FROM inventory
