"""Data quality checks that count or flag rows without dropping any.

Rules are mappings from a name to a SQL condition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from filinglake.functions.expressions import (
    aliased_exprs,
    literal,
    aliased_columns,
    quoted,
    stack_expr,
)

FLAG_PREFIX = "dq_"


def flag_rows(rows: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add a boolean `dq_<name>` column per rule: true for a problem, null if undetermined."""
    flags = {FLAG_PREFIX + name: condition for name, condition in rules.items()}
    return rows.selectExpr("*", *aliased_exprs(**flags))


def flag_count_aggregates(flagged_df: DataFrame) -> list[Column]:
    """Return aggregates for `total_rows` and each flag's count (null for an all-null flag)."""
    flag_counts = {
        flag.removeprefix(FLAG_PREFIX): f"sum(CAST({quoted(flag)} AS INT))"
        for flag in flagged_df.columns
        if flag.startswith(FLAG_PREFIX)
    }
    return aliased_columns(total_rows="count(*)", **flag_counts)


def flag_summary(flagged_df: DataFrame) -> DataFrame:
    """Compute `flag_count_aggregates` as a single-row DataFrame."""
    return flagged_df.agg(*flag_count_aggregates(flagged_df))


def enforce(rows: DataFrame, constraint: str | None) -> DataFrame:
    """Return `rows` with a lazy assertion that fails the job if a row violates `constraint`."""
    if constraint is None:
        return rows
    return rows.where(
        f"assert_true({constraint}, {literal(f'a row breaks {constraint}')}) IS NULL"
    )


def count_violations(expectation: str) -> str:
    """Return a SQL aggregate counting the rows where `expectation` is false or null."""
    return f"count_if(({expectation}) IS NOT TRUE)"


def evaluate_expectations(
    rows: DataFrame, expectations: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Count `passed` and `failed` rows per `expectation` and `by` group in a single pass."""
    failure_aggs = {
        f"_failed_{i}": count_violations(rule)
        for i, rule in enumerate(expectations.values())
    }
    counts = rows.groupBy(*by).agg(*aliased_columns(_rows="count(*)", **failure_aggs))
    results = {
        name: (f"_rows - {count_col}", count_col)
        for name, count_col in zip(expectations, failure_aggs)
    }
    return counts.selectExpr(
        *by, stack_expr(results, ("expectation", "passed", "failed"))
    )


def check_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a not-null check result per column: `row_count`, `failures` and `passed`."""
    return evaluate_expectations(
        rows, {name: f"{quoted(name)} IS NOT NULL" for name in columns}
    ).selectExpr(
        "expectation AS column_name",
        "passed + failed AS row_count",
        "failed AS failures",
        "failed = 0 AS passed",
    )


def find_null_rows(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns of rows failing `check_not_null`, once per null `column_name`."""
    null_checks = {name: (f"{quoted(name)} IS NULL",) for name in columns}
    checked_df = rows.selectExpr(
        stack_expr(null_checks, ("column_name", "_fails")), *keep
    )
    return checked_df.where("_fails").drop("_fails")
