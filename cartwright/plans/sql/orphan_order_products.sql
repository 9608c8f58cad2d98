SELECT product_id, count(*)::BIGINT AS orders, sum(quantity)::BIGINT AS total_quantity, sum(quantity * unit_price) AS revenue
FROM valid_sales s
WHERE s.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
GROUP BY 1
