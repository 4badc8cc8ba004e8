"""Register the scalar functions as SQL UDFs for users who query the tables in SQL."""

from pyspark.sql import SparkSession

from filinglake.functions import banking, dates, numbers

# Function name -> (parameters, body).
SQL_FUNCTIONS = {
    "compact_date": ("spelled STRING", dates.parse_compact_date("spelled")),
    "quarter_label": ("on_date DATE", dates.quarter_label("on_date")),
    "safe_divide": (
        "numerator DOUBLE, denominator DOUBLE",
        numbers.safe_divide("numerator", "denominator"),
    ),
    "annualize": (
        "amount DOUBLE, on_date DATE",
        banking.annualize("amount", "on_date"),
    ),
    "net_interest_margin": (
        "income DOUBLE, expense DOUBLE, assets BIGINT, on_date DATE",
        banking.net_interest_margin("income", "expense", "assets", "on_date"),
    ),
    "peer_group": ("assets BIGINT", banking.peer_group("assets")),
    "peer_group_sort": ("assets BIGINT", banking.peer_group_sort("assets")),
}


def register_sql_functions(spark: SparkSession, *names: str) -> None:
    """Register the named functions (all by default) as temporary SQL functions in this session.

    Spark inlines their bodies into the query, so they cost no more than the expressions do.
    """
    for name in names or SQL_FUNCTIONS:
        parameters, body = SQL_FUNCTIONS[name]
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURN {body}"
        )
