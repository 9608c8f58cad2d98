SELECT category, year(order_dt)::INT AS year, sum(revenue) AS revenue FROM enriched_sales GROUP BY 1, 2
