"""Models trained on the filings. Each takes `(spark, data_dir)` and returns its estimates.

All models train on every eligible row. Only coefficients and other aggregates whose size is
independent of the number of banks are collected to the driver.
"""
