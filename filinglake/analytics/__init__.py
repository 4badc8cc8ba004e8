"""Analytics queries over the filings. Each takes `(spark, data_dir)` and returns a DataFrame."""
