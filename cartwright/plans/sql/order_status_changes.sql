WITH r AS (
    SELECT order_id, status_clean,
        row_number() OVER (PARTITION BY order_id ORDER BY ingested_at ASC, order_date ASC NULLS LAST, product_id ASC NULLS LAST,
            country ASC NULLS LAST, status ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST, discount_pct ASC NULLS LAST) AS first_rn,
        row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_date ASC NULLS LAST, product_id ASC NULLS LAST,
            country ASC NULLS LAST, status ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST, discount_pct ASC NULLS LAST) AS last_rn,
        count(*) OVER (PARTITION BY order_id) AS n
    FROM standardized_orders
), f AS (SELECT order_id, status_clean AS s FROM r WHERE first_rn = 1 AND n > 1),
l AS (SELECT order_id, status_clean AS s FROM r WHERE last_rn = 1 AND n > 1)
SELECT f.s AS first_status, l.s AS last_status, count(*)::BIGINT AS orders
FROM f JOIN l ON f.order_id IS NOT DISTINCT FROM l.order_id GROUP BY 1, 2
