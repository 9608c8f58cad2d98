WITH u AS (
    SELECT product_id, country_clean, sum(quantity)::BIGINT AS units
    FROM valid_sales WHERE order_dt BETWEEN DATE '2024-10-03' AND DATE '2024-12-31' GROUP BY 1, 2
)
SELECT i.product_id, i.country_clean, i.stock_quantity, coalesce(u.units, 0)::BIGINT AS units_90d,
       CASE WHEN coalesce(u.units, 0) > 0 AND i.stock_quantity IS NOT NULL THEN
           sign(i.stock_quantity) * ((2 * 10 * 90 * abs(i.stock_quantity)::HUGEINT + u.units) // (2 * u.units))::DECIMAL(38,0)
           * 0.1::DECIMAL(2,1) END AS cover_days
FROM clean_inventory i LEFT JOIN u ON i.product_id = u.product_id AND i.country_clean = u.country_clean
