SELECT sub_category, sum(revenue) AS revenue, sum(quantity * base_price) AS list_revenue,
       ((2 * 10000 * (sum(revenue) * 100)::HUGEINT + (sum(quantity * base_price) * 100)::HUGEINT)
         // (2 * (sum(quantity * base_price) * 100)::HUGEINT))::DECIMAL(38,0) * 0.0001::DECIMAL(5,4) AS price_ratio
FROM enriched_sales WHERE base_price > 0 GROUP BY 1
