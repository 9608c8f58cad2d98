WITH m AS (
    SELECT category, strftime(order_dt, '%Y-%m') AS month, year(order_dt) * 12 + month(order_dt) AS idx, sum(revenue) AS revenue
    FROM enriched_sales WHERE order_dt IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.category, a.month, a.revenue, sum(b.revenue) AS revenue_3m
FROM m a JOIN m b ON a.category IS NOT DISTINCT FROM b.category AND b.idx BETWEEN a.idx - 2 AND a.idx
GROUP BY a.category, a.month, a.revenue
