SELECT product_id, count(*)::BIGINT AS n FROM products GROUP BY 1 HAVING count(*) > 1
