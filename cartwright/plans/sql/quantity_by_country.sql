SELECT country_clean, sum(quantity)::BIGINT AS total_quantity
FROM valid_sales WHERE order_dt IS NOT NULL GROUP BY 1
