WITH g AS (
    SELECT order_id, count(*)::BIGINT AS n,
           count(DISTINCT order_date) + max(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END) AS c1,
           count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS c2,
           count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS c3,
           count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS c4,
           count(DISTINCT quantity) + max(CASE WHEN quantity IS NULL THEN 1 ELSE 0 END) AS c5,
           count(DISTINCT unit_price) + max(CASE WHEN unit_price IS NULL THEN 1 ELSE 0 END) AS c6,
           count(DISTINCT discount_pct) + max(CASE WHEN discount_pct IS NULL THEN 1 ELSE 0 END) AS c7,
           count(DISTINCT ingested_at) + max(CASE WHEN ingested_at IS NULL THEN 1 ELSE 0 END) AS c8
    FROM sales_orders s GROUP BY order_id HAVING count(*) > 1
), v AS (
    SELECT order_id, count(*) AS versions FROM (SELECT DISTINCT * FROM sales_orders) GROUP BY order_id
)
SELECT g.order_id, n, versions::BIGINT AS versions,
       list_filter([CASE WHEN c1 > 1 THEN 'order_date' END, CASE WHEN c2 > 1 THEN 'product_id' END,
                    CASE WHEN c3 > 1 THEN 'country' END, CASE WHEN c4 > 1 THEN 'status' END,
                    CASE WHEN c5 > 1 THEN 'quantity' END, CASE WHEN c6 > 1 THEN 'unit_price' END,
                    CASE WHEN c7 > 1 THEN 'discount_pct' END, CASE WHEN c8 > 1 THEN 'ingested_at' END], lambda x: x IS NOT NULL)
           AS differing_columns
FROM g JOIN v ON g.order_id IS NOT DISTINCT FROM v.order_id
