SELECT order_id, count(*)::BIGINT AS n FROM sales_orders GROUP BY 1 HAVING count(*) > 1
