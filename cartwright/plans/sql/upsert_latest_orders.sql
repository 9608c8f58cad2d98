WITH latest AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY order_id
               ORDER BY ingested_at DESC NULLS LAST, order_date ASC NULLS LAST, product_id ASC NULLS LAST,
                        country ASC NULLS LAST, status ASC NULLS LAST, quantity ASC NULLS LAST,
                        unit_price ASC NULLS LAST, discount_pct ASC NULLS LAST) AS pick,
           count(*) OVER (PARTITION BY order_id)::BIGINT AS record_count
    FROM standardized_orders
)
SELECT * EXCLUDE (pick) FROM latest WHERE pick = 1
