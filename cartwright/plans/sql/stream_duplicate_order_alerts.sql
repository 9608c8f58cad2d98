SELECT order_id, count(*)::BIGINT AS n, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM sales_orders GROUP BY 1 HAVING count(*) > 1
