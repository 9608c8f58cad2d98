WITH d AS (SELECT DISTINCT product_id, category, sub_category, base_price, launch_date FROM products),
v AS (SELECT product_id, count(*) AS versions FROM d GROUP BY 1),
p AS (
    SELECT product_id, count(*)::BIGINT AS n, min(base_price) AS min_base_price, max(base_price) AS max_base_price,
           coalesce(list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))), []::VARCHAR[]) AS categories
    FROM products GROUP BY 1 HAVING count(*) > 1
)
SELECT p.product_id, p.n, p.min_base_price, p.max_base_price, p.categories
FROM p JOIN v ON p.product_id = v.product_id WHERE v.versions > 1
