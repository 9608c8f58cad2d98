WITH lines AS (
    SELECT category, discount_pct_clean, revenue,
           CASE WHEN discount_pct_clean > 0 THEN revenue * least(discount_pct_clean, 100) * 0.01::DECIMAL(3,2) END AS off
    FROM enriched_sales
), totals AS (
    SELECT category, count(*)::BIGINT AS orders,
           count(*) FILTER (WHERE discount_pct_clean IS NULL)::BIGINT AS orders_missing_discount,
           count(*) FILTER (WHERE discount_pct_clean > 100)::BIGINT AS orders_above_cap,
           sum(revenue)::DECIMAL(38,2) AS gross_revenue,
           round(coalesce(sum(off), 0), 2)::DECIMAL(38,2) AS discount_amount
    FROM lines GROUP BY 1
)
SELECT category, orders, orders_missing_discount, gross_revenue, discount_amount,
       (gross_revenue - discount_amount)::DECIMAL(38,2) AS net_revenue,
       CASE WHEN gross_revenue <> 0 THEN
           ((2 * (discount_amount * 100)::HUGEINT * 10000 + (gross_revenue * 100)::HUGEINT)
            // (2 * (gross_revenue * 100)::HUGEINT))::DECIMAL(38,0) * 0.01::DECIMAL(3,2) END
           AS discount_share_pct, orders_above_cap
FROM totals
