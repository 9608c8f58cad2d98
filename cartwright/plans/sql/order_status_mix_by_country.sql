SELECT country_clean, status_clean, count(*)::BIGINT AS orders, sum(quantity * unit_price) AS revenue
FROM valid_sales GROUP BY 1, 2
