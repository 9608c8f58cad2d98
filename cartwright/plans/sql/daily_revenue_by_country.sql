SELECT order_dt, country_clean, count(*)::BIGINT AS orders, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * unit_price) AS revenue
FROM valid_sales WHERE order_dt IS NOT NULL GROUP BY 1, 2
