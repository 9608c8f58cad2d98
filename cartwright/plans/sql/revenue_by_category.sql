SELECT category, sum(revenue) AS revenue, sum(quantity)::BIGINT AS total_quantity,
       (2 * (sum(revenue) * 100)::HUGEINT + 100 * sum(quantity)) // (200 * sum(quantity)) AS avg_price
FROM enriched_sales GROUP BY 1
