SELECT strftime(order_dt, '%Y-%m') AS month, sum(quantity * unit_price) AS revenue FROM valid_sales GROUP BY 1
