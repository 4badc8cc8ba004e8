"""Scalar functions that take and return SQL expression strings.

Using strings lets one definition work in `selectExpr`, `where`, persistent views and SQL
functions. Wrap a result in `pyspark.sql.functions.expr` to get a `Column`. To pass `Column`
arguments, use `pyspark.sql.functions.call_function` with the functions in `registry`.
"""
