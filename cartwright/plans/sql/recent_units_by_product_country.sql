SELECT product_id, country_clean, total_sales FROM recent_units
