SELECT min(quantity) AS min_quantity, max(quantity) AS max_quantity, min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price
FROM clean_sales_orders
