SELECT sub_category,
       CASE WHEN count(base_price) > 0 THEN
           (2 * (sum(base_price) * 100)::HUGEINT + 100 * count(base_price)) // (200 * count(base_price)) END AS avg_base_price,
       sum(quantity)::BIGINT AS total_quantity, sum(revenue) AS revenue
FROM enriched_sales GROUP BY 1
