SELECT 'sales_orders' AS table_name, 'order_date' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE order_date = '')::BIGINT AS empty_count, CASE WHEN count(*) > 0 THEN ((2 * 100 * 100 * count(*) FILTER (WHERE order_date IS NULL OR order_date = '')::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(38,0) * 0.01::DECIMAL(3,2) END AS missing_pct FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'country' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE country = '')::BIGINT AS empty_count, CASE WHEN count(*) > 0 THEN ((2 * 100 * 100 * count(*) FILTER (WHERE country IS NULL OR country = '')::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(38,0) * 0.01::DECIMAL(3,2) END AS missing_pct FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'status' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE status = '')::BIGINT AS empty_count, CASE WHEN count(*) > 0 THEN ((2 * 100 * 100 * count(*) FILTER (WHERE status IS NULL OR status = '')::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(38,0) * 0.01::DECIMAL(3,2) END AS missing_pct FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'discount_pct' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE discount_pct = '')::BIGINT AS empty_count, CASE WHEN count(*) > 0 THEN ((2 * 100 * 100 * count(*) FILTER (WHERE discount_pct IS NULL OR discount_pct = '')::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(38,0) * 0.01::DECIMAL(3,2) END AS missing_pct FROM sales_orders
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE category = '')::BIGINT AS empty_count, CASE WHEN count(*) > 0 THEN ((2 * 100 * 100 * count(*) FILTER (WHERE category IS NULL OR category = '')::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(38,0) * 0.01::DECIMAL(3,2) END AS missing_pct FROM products
UNION ALL
SELECT 'products' AS table_name, 'sub_category' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE sub_category = '')::BIGINT AS empty_count, CASE WHEN count(*) > 0 THEN ((2 * 100 * 100 * count(*) FILTER (WHERE sub_category IS NULL OR sub_category = '')::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(38,0) * 0.01::DECIMAL(3,2) END AS missing_pct FROM products
UNION ALL
SELECT 'products' AS table_name, 'launch_date' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE launch_date = '')::BIGINT AS empty_count, CASE WHEN count(*) > 0 THEN ((2 * 100 * 100 * count(*) FILTER (WHERE launch_date IS NULL OR launch_date = '')::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(38,0) * 0.01::DECIMAL(3,2) END AS missing_pct FROM products
UNION ALL
SELECT 'inventory' AS table_name, 'warehouse_country' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE warehouse_country = '')::BIGINT AS empty_count, CASE WHEN count(*) > 0 THEN ((2 * 100 * 100 * count(*) FILTER (WHERE warehouse_country IS NULL OR warehouse_country = '')::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(38,0) * 0.01::DECIMAL(3,2) END AS missing_pct FROM inventory
UNION ALL
SELECT 'inventory' AS table_name, 'last_stock_update' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE last_stock_update = '')::BIGINT AS empty_count, CASE WHEN count(*) > 0 THEN ((2 * 100 * 100 * count(*) FILTER (WHERE last_stock_update IS NULL OR last_stock_update = '')::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(38,0) * 0.01::DECIMAL(3,2) END AS missing_pct FROM inventory
