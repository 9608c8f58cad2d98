SELECT country_clean, count(*)::BIGINT AS total_products,
       count(*) FILTER (WHERE inventory_status = 'Dead Stock')::BIGINT AS dead_stock,
       count(*) FILTER (WHERE inventory_status = 'Extreme Overstock')::BIGINT AS extreme_overstock,
       count(*) FILTER (WHERE inventory_status = 'Overstock')::BIGINT AS overstock,
       count(*) FILTER (WHERE inventory_status = 'Healthy')::BIGINT AS health
FROM stock_status GROUP BY 1
