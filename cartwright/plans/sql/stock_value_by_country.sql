WITH prices AS (
    SELECT product_id, min(base_price) AS list_price FROM products GROUP BY 1
), rows AS (
    SELECT i.country_clean, CASE WHEN i.stock_quantity > 0 THEN i.stock_quantity END AS on_hand, p.list_price
    FROM clean_inventory i LEFT JOIN prices p ON i.product_id = p.product_id
)
SELECT country_clean, count(*)::BIGINT AS stock_rows,
       coalesce(sum(on_hand), 0)::BIGINT AS units_on_hand,
       coalesce(sum(on_hand) FILTER (WHERE list_price IS NULL), 0)::BIGINT AS unpriced_units,
       coalesce(sum(on_hand * list_price), 0)::DECIMAL(38,2) AS stock_value
FROM rows GROUP BY 1
