SELECT warehouse_country, count(*)::BIGINT AS stock_rows, sum(stock_quantity)::BIGINT AS stock_units
FROM clean_inventory
WHERE country_clean IS NULL OR country_clean NOT IN ('Czech Republic', 'Germany', 'Poland')
GROUP BY 1
