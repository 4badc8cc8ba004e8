"""Assertions for comparing Spark results with reference SQL queries."""

import json
import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from filinglake.datasets import RAW_TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in RAW_TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    actual_df: DataFrame,
    data_dir: str,
    sql: str,
    json_columns: Sequence[str] = (),
    tolerance: float = 1e-9,
) -> None:
    """Assert that the schema and rows match the SQL result, ignoring `json_columns` formatting."""
    assert_tables_equal(
        actual_df.toArrow(), run_sql(data_dir, sql), json_columns, tolerance
    )


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that two DataFrames have the same columns and rows, ignoring row order."""
    assert_tables_equal(actual_df.toArrow(), expected_df.toArrow())


def assert_tables_equal(
    actual: pa.Table,
    expected: pa.Table,
    json_columns: Sequence[str] = (),
    tolerance: float = 1e-9,
) -> None:
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *(_get_sorted_rows(table, json_columns) for table in (actual, expected))
    ):
        assert actual_row == expected_row or all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual.column_names}\n   got {actual_row}\nwanted {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        is_tz_aware = pa.types.is_timestamp(arrow_type) and arrow_type.tz
        return "instant" if is_tz_aware else str(arrow_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _get_sorted_rows(table: pa.Table, json_columns: Sequence[str]) -> list[tuple]:
    columns = []
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(column.type):
            column = column.cast("int64")
        values = column.to_pylist()
        if name in json_columns:
            values = [
                json.dumps(json.loads(v, parse_int=float), sort_keys=True)
                for v in values
            ]
        columns.append(values)
    # Sort by floating-point columns last, since rounding errors could change the row order.
    sort_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(table.schema[i].type)
    )
    return sorted(
        zip(*columns),
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices],
    )


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    return a == b
