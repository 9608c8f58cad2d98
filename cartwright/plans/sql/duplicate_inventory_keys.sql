SELECT product_id, warehouse_country, count(*)::BIGINT AS n FROM inventory GROUP BY 1, 2 HAVING count(*) > 1
