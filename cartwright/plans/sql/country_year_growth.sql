WITH cy AS (
    SELECT country_clean, year(order_dt)::INT AS year, sum(quantity * unit_price) AS revenue
    FROM valid_sales WHERE order_dt IS NOT NULL GROUP BY 1, 2
), j AS (
    SELECT a.country_clean, a.year, a.revenue, b.revenue AS prev_revenue
    FROM cy a LEFT JOIN cy b ON a.country_clean IS NOT DISTINCT FROM b.country_clean AND b.year = a.year - 1
)
SELECT country_clean, year, revenue, prev_revenue,
       CASE WHEN prev_revenue IS NOT NULL AND prev_revenue <> 0 THEN
           sign((revenue - prev_revenue) * prev_revenue)
           * ((2 * abs((revenue - prev_revenue) * 100)::HUGEINT * 100 * 100 + abs(prev_revenue * 100)::HUGEINT)
              // (2 * abs(prev_revenue * 100)::HUGEINT))::DECIMAL(38,0) * 0.01::DECIMAL(3,2)
       END AS growth_pct
FROM j
