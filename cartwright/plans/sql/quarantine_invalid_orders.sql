WITH t AS (
    SELECT s.*,
        s.order_date IS NULL OR s.order_date = '' AS missing_date,
        country_clean IN ('Austria', 'Czech Republic', 'France', 'Germany', 'Italy', 'Netherlands', 'Poland', 'Slovakia', 'Spain', 'Sweden')
            AS known_country,
        EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id) AS known_product
    FROM standardized_orders s
), r AS (
    SELECT order_id, order_date, product_id, country, status, quantity, unit_price, discount_pct, ingested_at,
        list_sort(list_filter([
            CASE WHEN missing_date THEN 'missing_date' END,
            CASE WHEN NOT missing_date AND order_dt IS NULL THEN 'bad_date' END,
            CASE WHEN NOT coalesce(quantity BETWEEN 1 AND 100, false) THEN 'bad_quantity' END,
            CASE WHEN NOT coalesce(unit_price > 0, false) THEN 'bad_price' END,
            CASE WHEN discount_pct IS NOT NULL AND discount_pct <> '' AND discount_pct_clean IS NULL THEN 'bad_discount' END,
            CASE WHEN NOT coalesce(known_country, false) THEN 'unknown_country' END,
            CASE WHEN product_id IS NULL OR NOT known_product THEN 'unknown_product' END], lambda x: x IS NOT NULL)) AS reasons
    FROM t
)
SELECT * FROM r WHERE len(reasons) > 0
