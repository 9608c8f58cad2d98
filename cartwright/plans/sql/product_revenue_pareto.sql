WITH r AS (
    SELECT product_id, sum(quantity * unit_price) AS revenue FROM valid_sales WHERE product_id IS NOT NULL GROUP BY 1
), k AS (
    SELECT product_id, revenue,
           row_number() OVER (ORDER BY revenue DESC, product_id ASC) AS rank,
           sum(revenue) OVER (ORDER BY revenue DESC, product_id ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(revenue) OVER () AS total
    FROM r
)
SELECT product_id, rank::BIGINT AS rank, revenue,
       CASE WHEN total <> 0 THEN
           ((2 * 100 * 100 * (cum * 100)::HUGEINT + (total * 100)::HUGEINT) // (2 * (total * 100)::HUGEINT))::DECIMAL(38,0)
           * 0.01::DECIMAL(3,2) END AS cum_share_pct
FROM k
