"""Schema, size and completeness audits of stored tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filinglake.datasets import RAW_TABLE_SCHEMAS
from filinglake.functions.expressions import (
    aliased_exprs,
    is_in,
    literal,
    aliased_columns,
    quoted,
    stack_expr,
)
from filinglake.operators.unions import union_with_labels
from filinglake.sinks.tables import describe_table, table_files, table_names
from filinglake.sources.tables import refresh_and_read_table, read_table, table_path
from filinglake.workspace import run_concurrently


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, total row count and non-null count."""
    non_null_counts = {
        f"_filled_{n}": f"count({quoted(name)})"
        for n, name in enumerate(rows.columns, 1)
    }
    profile_exprs = {
        name: (str(n), literal(sql_type), "_rows", f"_filled_{n}")
        for n, (name, sql_type) in enumerate(rows.dtypes, 1)
    }
    return rows.selectExpr(
        *aliased_exprs(_rows="count(*)", **non_null_counts)
    ).selectExpr(
        stack_expr(
            profile_exprs,
            ("column_name", "column_no", "data_type", "row_count", "filled_count"),
        )
    )


def summarize_by_report_date(silver: DataFrame) -> DataFrame:
    """Summarize row count, total assets and last ingestion by report date, to check freshness."""
    return silver.groupBy("report_date").agg(
        *aliased_columns(
            row_count="count(*)",
            asset_total="sum(total_assets)",
            last_ingested_at="max(ingested_at)",
        )
    )


def audit_database(
    spark: SparkSession, database: str, tables: Sequence[str] | None = None
) -> DataFrame:
    """Report the schema, partitioning and size of the given tables in a database (default: all).

    Extends each table's `profile_columns` output with `is_partition` and the `file_count` and
    `byte_count` of its data files (zero for views). Requires at least one table. Read-only.
    """

    def audit_table(table: str) -> DataFrame:
        partition_columns = describe_table(spark, table).get("partition_columns", [])
        file_count, byte_count = (
            table_files(spark, table).selectExpr("count(*)", "sum(_bytes)").first()
        )
        return profile_columns(refresh_and_read_table(spark, table)).selectExpr(
            "lower(column_name) AS column_name",
            "column_no",
            "data_type",
            f"{is_in('column_name', partition_columns)} AS is_partition",
            "row_count",
            "filled_count",
            *aliased_exprs(
                file_count=f"{file_count}L", byte_count=f"{byte_count or 0}L"
            ),
        )

    names = tables or table_names(spark, database)
    return union_with_labels(
        {name: audit_table(f"{database}.{name}") for name in names}, "table_name"
    )


def raw_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw table's row count, stored schema and non-null counts for load validation.

    `difference` flags columns that are `missing`, `undeclared` or `retyped` relative to the
    declared schema that jobs use to read the table.
    """
    difference_expr = """CASE
        WHEN data_type IS NULL THEN 'missing' WHEN declared_type IS NULL THEN 'undeclared'
        WHEN data_type <> declared_type THEN 'retyped' END"""

    def profile_raw_table(name: str) -> DataFrame:
        stored_df = spark.read.parquet(table_path(data_dir, name), mergeSchema=True)
        declared_types = dict(read_table(spark, data_dir, name).dtypes)
        missing_columns = declared_types.keys() - {
            column.lower() for column in stored_df.columns
        }
        padded_df = stored_df.selectExpr(
            "*", *aliased_exprs(**dict.fromkeys(sorted(missing_columns), "NULL"))
        )
        type_map_args = ", ".join(
            f"{literal(column)}, {literal(sql_type)}"
            for column, sql_type in declared_types.items()
        )
        return profile_columns(padded_df).selectExpr(
            "column_name",
            *(
                f"IF(data_type = 'void', NULL, {c}) AS {c}"
                for c in ("column_no", "data_type")
            ),
            "row_count",
            "filled_count",
            f"map({type_map_args})[lower(column_name)] AS declared_type",
        )

    profiles = run_concurrently(
        spark, *(partial(profile_raw_table, name) for name in RAW_TABLE_SCHEMAS)
    )
    inventory_df = union_with_labels(
        dict(zip(RAW_TABLE_SCHEMAS, profiles)), "table_name"
    )
    return inventory_df.selectExpr("*", f"{difference_expr} AS difference")
