WITH r AS (
    SELECT strftime((ingested_at AT TIME ZONE 'UTC')::DATE, '%Y-%m') AS arrival_month, (ingested_at AT TIME ZONE 'UTC')::DATE AS arrived,
        order_dt AS dt
    FROM standardized_orders
)
SELECT arrival_month, count(*)::BIGINT AS arrivals, count(*) FILTER (WHERE dt IS NULL)::BIGINT AS undated,
       count(*) FILTER (WHERE arrived - dt > 30)::BIGINT AS late_rows, max(arrived - dt)::INT AS max_delay_days
FROM r GROUP BY 1
