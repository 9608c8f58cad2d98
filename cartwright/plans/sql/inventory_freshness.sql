SELECT country_clean, count(*)::BIGINT AS total_products,
       count(*) FILTER (WHERE stock_quantity <= 15 AND last_stock_dt > DATE '2023-06-30')::BIGINT AS low_stock_only,
       count(*) FILTER (WHERE stock_quantity > 15 AND last_stock_dt <= DATE '2023-06-30')::BIGINT AS outdated_only,
       count(*) FILTER (WHERE stock_quantity <= 15 AND last_stock_dt <= DATE '2023-06-30')::BIGINT AS both_issues
FROM clean_inventory GROUP BY 1
