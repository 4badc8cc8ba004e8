"""Helpers for building small raw test tables. All banks, names and figures are synthetic."""

import datetime
import gzip
import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from filinglake.datasets import RAW_TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ltz": pa.timestamp("us", tz="UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def parse_utc(text: str) -> datetime.datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def quarter_ends(first_year: int, last_year: int) -> list[str]:
    years = range(first_year, last_year + 1)
    return [
        f"{year}{end}" for year in years for end in ("0331", "0630", "0930", "1231")
    ]


# Defaults for non-nullable columns that a test does not set.
DEFAULTS = {
    "financials": {
        "ingested_at": parse_utc("2025-01-01"),
        "source": "test",
        "batch_id": "b1",
    },
    "financial_documents": {
        "source_file": "f.json",
        "loaded_at": datetime.datetime(2025, 1, 1),
    },
    "api_responses": {
        "run_id": 1,
        "endpoint": "financials",
        "page_offset": 0,
        "page_limit": 25,
        "attempt": 1,
        "status": 200,
        "fetched_at": parse_utc("2025-01-01"),
    },
    "landing_files": {"file_name": "f.json", "landed_at": parse_utc("2025-01-01")},
    "institutions": {"loaded_at": parse_utc("2025-01-01")},
}


def make_arrow_table(
    table_name: str, rows: Iterable[Mapping], first_id: int = 1
) -> pa.Table:
    """Build a raw Arrow table whose ID column, if any, increments from `first_id`."""
    column_types = dict(
        column.split() for column in RAW_TABLE_SCHEMAS[table_name].split(",")
    )
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    id_column = "" if table_name == "industry_summary" else schema.names[0]
    defaults = DEFAULTS.get(table_name, {})
    records = [
        {id_column: row_id, **defaults, **row}
        for row_id, row in enumerate(rows, first_id)
    ]
    return pa.Table.from_pylist(records, schema)


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping], first_id: int = 1
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows, first_id), RAW_TABLE_SCHEMAS[table_name]
    )


def make_df_from_columns(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def make_data_dir(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to `folder` and return its path. Unspecified tables are empty."""
    for name in RAW_TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_page_body(*elements: object, total: object = None) -> str:
    return json.dumps({"meta": {"total": total}, "data": list(elements)})


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.selectExpr(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def data_files(spark: SparkSession, table: str) -> set[str]:
    spark.catalog.refreshTable(table)
    return set(spark.table(table).inputFiles())
