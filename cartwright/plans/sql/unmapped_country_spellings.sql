SELECT country, count(*)::BIGINT AS orders FROM clean_sales_orders
WHERE country_clean IS NULL OR country_clean NOT IN
    ('Austria', 'Czech Republic', 'Germany', 'Spain', 'France', 'Netherlands', 'Italy', 'Poland', 'Sweden', 'Slovakia')
GROUP BY 1
