SELECT order_id, discount_pct FROM clean_sales_orders
WHERE discount_pct IS NOT NULL AND NOT regexp_full_match(discount_pct, '[0-9]+(\.[0-9]+)?')
