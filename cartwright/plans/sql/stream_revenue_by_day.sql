SELECT order_dt, count(*)::BIGINT AS orders, sum(quantity * unit_price) AS revenue
FROM stream_clean_sales
WHERE order_dt IS NOT NULL AND quantity BETWEEN 1 AND 100 AND unit_price > 0
GROUP BY 1
