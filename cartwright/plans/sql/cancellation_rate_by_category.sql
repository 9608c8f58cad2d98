SELECT category, count(*)::BIGINT AS orders, count(*) FILTER (WHERE status_clean = 'CANCELLED')::BIGINT AS cancelled,
       ((2 * 100 * 100 * count(*) FILTER (WHERE status_clean = 'CANCELLED')::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(38,0)
           * 0.01::DECIMAL(3,2) AS cancel_pct
FROM enriched_sales GROUP BY 1
