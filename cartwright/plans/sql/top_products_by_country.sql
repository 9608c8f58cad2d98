WITH r AS (
    SELECT country_clean, product_id, sum(quantity * unit_price) AS revenue
    FROM valid_sales WHERE product_id IS NOT NULL GROUP BY 1, 2
), k AS (
    SELECT *, row_number() OVER (PARTITION BY country_clean ORDER BY revenue DESC, product_id ASC) AS rank FROM r
)
SELECT country_clean, rank::INT AS rank, product_id, revenue FROM k WHERE rank <= 10
