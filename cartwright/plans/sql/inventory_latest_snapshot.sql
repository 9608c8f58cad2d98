WITH r AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id, country_clean
        ORDER BY last_stock_dt DESC NULLS LAST, stock_quantity DESC NULLS LAST, warehouse_country ASC) AS rn,
        count(*) OVER (PARTITION BY product_id, country_clean) AS source_rows
    FROM clean_inventory WHERE country_clean IS NOT NULL
)
SELECT product_id, country_clean, stock_quantity, last_stock_dt, source_rows::BIGINT AS source_rows FROM r WHERE rn = 1
