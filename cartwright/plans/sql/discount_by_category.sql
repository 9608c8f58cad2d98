SELECT category, CASE WHEN count(*) FILTER (WHERE discount_pct_clean > 0) > 0 THEN
           ((2 * (sum(discount_pct_clean) FILTER (WHERE discount_pct_clean > 0) * 100)::HUGEINT
             + count(*) FILTER (WHERE discount_pct_clean > 0))
            // (2 * count(*) FILTER (WHERE discount_pct_clean > 0)))::DECIMAL(38,0) * 0.01::DECIMAL(3,2) END AS avg_discount,
       min(discount_pct_clean) FILTER (WHERE discount_pct_clean > 0) AS min_discount,
       max(discount_pct_clean) FILTER (WHERE discount_pct_clean > 0) AS max_discount,
       count(*) FILTER (WHERE discount_pct_clean > 0)::BIGINT AS orders_with_discount,
       count(*) FILTER (WHERE discount_pct_clean = 0)::BIGINT AS orders_without_discount,
       count(*) FILTER (WHERE discount_pct_clean IS NULL)::BIGINT AS missing_discount_data
FROM enriched_sales GROUP BY 1
