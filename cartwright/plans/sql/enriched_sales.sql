SELECT order_id, order_dt, country_clean, quantity, unit_price, discount_pct_clean, category, sub_category, base_price, revenue
FROM enriched_sales
