"""End-to-end analyses: each function takes ``(spark, tables_dir)`` and returns a DataFrame."""
