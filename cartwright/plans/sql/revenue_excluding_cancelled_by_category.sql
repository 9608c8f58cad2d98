WITH totals AS (
    SELECT category, sum(revenue)::DECIMAL(38,2) AS gross_revenue,
           coalesce(sum(revenue) FILTER (WHERE status_clean = 'CANCELLED'), 0)::DECIMAL(38,2) AS cancelled_revenue
    FROM enriched_sales GROUP BY 1
)
SELECT category, gross_revenue, cancelled_revenue,
       (gross_revenue - cancelled_revenue)::DECIMAL(38,2) AS kept_revenue,
       CASE WHEN gross_revenue <> 0 THEN
           ((2 * (cancelled_revenue * 100)::HUGEINT * 10000 + (gross_revenue * 100)::HUGEINT)
            // (2 * (gross_revenue * 100)::HUGEINT))::DECIMAL(38,0) * 0.01::DECIMAL(3,2) END
           AS cancelled_revenue_pct
FROM totals
