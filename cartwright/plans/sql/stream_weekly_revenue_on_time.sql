WITH k AS (
    SELECT (order_dt - (isodow(order_dt) - 1)::INT) AS week_start, quantity * unit_price AS revenue,
           (ingested_at AT TIME ZONE 'UTC')::DATE <= order_dt + 30 AS on_time
    FROM stream_clean_sales
    WHERE order_dt IS NOT NULL AND quantity BETWEEN 1 AND 100 AND unit_price > 0
)
SELECT week_start, count(*) FILTER (WHERE on_time)::BIGINT AS orders,
       coalesce(sum(revenue) FILTER (WHERE on_time), 0) AS revenue,
       count(*) FILTER (WHERE NOT on_time)::BIGINT AS late_rows
FROM k GROUP BY 1
