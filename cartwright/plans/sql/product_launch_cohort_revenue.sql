SELECT year(p.launch_dt)::INT AS launch_year, year(s.order_dt)::INT AS order_year, sum(s.quantity * s.unit_price) AS revenue,
       sum(s.quantity)::BIGINT AS total_quantity, count(DISTINCT s.product_id)::BIGINT AS products
FROM valid_sales s JOIN clean_products p ON s.product_id = p.product_id
GROUP BY 1, 2
