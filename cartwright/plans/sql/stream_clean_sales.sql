SELECT * FROM stream_clean_sales
