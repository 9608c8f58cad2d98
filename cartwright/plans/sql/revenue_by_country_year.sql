SELECT country_clean, year(order_dt)::INT AS year, sum(quantity * unit_price) AS revenue, sum(quantity)::BIGINT AS total_quantity,
       (2 * (sum(quantity * unit_price) * 100)::HUGEINT + 100 * sum(quantity)) // (200 * sum(quantity)) AS avg_price
FROM valid_sales WHERE order_dt IS NOT NULL GROUP BY 1, 2
