WITH ok AS (
    SELECT order_id, count(*)::BIGINT AS valid_versions FROM sales_orders
    WHERE quantity BETWEEN 1 AND 100 AND unit_price > 0 GROUP BY 1
)
SELECT c.order_id, c.quantity AS survivor_quantity, c.unit_price AS survivor_unit_price, ok.valid_versions
FROM clean_sales_orders c JOIN ok ON c.order_id IS NOT DISTINCT FROM ok.order_id
WHERE NOT coalesce(c.quantity BETWEEN 1 AND 100 AND c.unit_price > 0, false)
