SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE discount_pct_clean IS NULL)::BIGINT AS null_values,
       count(*) FILTER (WHERE trim(discount_pct_clean::VARCHAR) = '')::BIGINT AS empty_strings
FROM clean_sales_orders
