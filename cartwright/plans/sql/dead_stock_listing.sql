WITH lp AS (SELECT product_id, min(base_price) AS list_price FROM products GROUP BY 1)
SELECT s.product_id, s.country_clean, s.stock_quantity, lp.list_price, s.stock_quantity * lp.list_price AS stock_value
FROM stock_status s LEFT JOIN lp ON s.product_id = lp.product_id
WHERE s.inventory_status = 'Dead Stock'
