"""Jobs that load, build and maintain persistent tables.

Jobs that take `(spark, data_dir)` read the raw tables in `data_dir` and return their result.
They write to `database`, which defaults to a new database in the shared directory.
"""
