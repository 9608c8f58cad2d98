SELECT category, month(order_dt)::INT AS month_num, strftime(order_dt, '%B') AS month_name, sum(revenue) AS revenue
FROM enriched_sales GROUP BY 1, 2, 3
