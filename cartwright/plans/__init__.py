"""Jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame over the raw tables there."""
