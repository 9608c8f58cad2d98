SELECT min(base_price) AS min_base_price, max(base_price) AS max_base_price FROM products
