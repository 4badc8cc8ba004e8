"""Load the paginated API feed into bronze tables, either directly or via landing files.

Direct loads overwrite their tables. File-based loads land the entire feed as a new batch on
every run and append it to bronze.
"""

import json
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from filinglake.datasets import DATASET_FIELDS
from filinglake.functions.documents import (
    field_count,
    field_value,
    record_to_map,
    uppercase_field_names,
)
from filinglake.functions.expressions import (
    aliased_exprs,
    pushdown_barrier,
    aliased_columns,
    quoted,
    stack_expr,
)
from filinglake.operators.records import (
    column_name,
    infer_fields,
    record_shape,
    unwrap_records,
)
from filinglake.operators.unions import union_with_labels
from filinglake.plans.bronze import (
    RAW_DATE_COLUMN,
    build_bronze_dataset,
    restore_raw_date,
    sanitize_partition_date,
)
from filinglake.sinks.landing import land_arrays, land_ndjson
from filinglake.sinks.tables import (
    database_folder,
    ensure_database,
    set_properties,
    table_property,
    write_table,
)
from filinglake.sources.responses import Feed, read_feed, read_response_log
from filinglake.sources.tables import refresh_and_read_table
from filinglake.streaming.documents import (
    document_table,
    ensure_document_table,
    load_documents,
)
from filinglake.streaming.ndjson import RUN_ID_COLUMN, load_ndjson_columns
from filinglake.workspace import run_concurrently

# Datasets loaded directly from the feed, mapped to their optional source tag.
DIRECT_DATASETS = {
    "financials": "fdic_financials",
    "institutions": None,
    "failures": None,
}
NDJSON_DATASETS = ("institutions", "history", "summary", "failures")

_LOAD_HISTORY = "filinglake.load_history"


def load_dataset(
    feed: Feed,
    database: str,
    dataset: str,
    source: str | None = None,
    ignore_case: bool = False,
) -> DataFrame:
    """Overwrite a dataset's bronze table and return it. An empty feed preserves existing rows.

    The schema is merged: undeclared fields are added with a type that fits all their values, and
    columns missing from the feed are retained. `ignore_case` makes field names case-insensitive.
    """
    spark = feed.elements.sparkSession
    table = f"{database}.{dataset}"
    records = feed.records_of(dataset)
    declared_fields = DATASET_FIELDS[dataset]
    if ignore_case:
        normalized = pushdown_barrier(uppercase_field_names("record"))
        records = records.selectExpr("fetch_ended_at", f"{normalized} AS record")
    inferred_fields = infer_fields(
        records, record_shape(declared_fields), declared_fields
    )
    history = _read_load_history(spark, table)
    history["loads"] += 1
    history["added_in"] = (
        dict.fromkeys(inferred_fields, history["loads"]) | history["added_in"]
    )
    properties = {_LOAD_HISTORY: json.dumps(history)}
    partition_by_date = dataset == "financials"
    if not inferred_fields and spark.catalog.tableExists(table) and records.isEmpty():
        set_properties(spark, table, properties)
    else:
        bronze_df = build_bronze_dataset(
            records, declared_fields | inferred_fields, source
        )
        write_table(
            sanitize_partition_date(bronze_df) if partition_by_date else bronze_df,
            table,
            partition_by=["repdte"] if partition_by_date else [],
            schema_mode="merge",
            properties=properties,
        )
    return read_dataset(spark, database, dataset)


def load_direct_datasets(
    responses: DataFrame, database: str, ignore_case: bool = False
) -> dict[str, DataFrame]:
    """Run `load_dataset` concurrently for financials, institutions and failures."""
    load = partial(
        load_dataset, read_feed(responses, DIRECT_DATASETS, timed=True), database
    )
    tasks = (partial(load, *entry, ignore_case) for entry in DIRECT_DATASETS.items())
    return dict(zip(DIRECT_DATASETS, run_concurrently(responses.sparkSession, *tasks)))


def read_dataset(spark: SparkSession, database: str, dataset: str) -> DataFrame:
    """Read the bronze table written by `load_dataset`."""
    bronze_df = refresh_and_read_table(spark, f"{database}.{dataset}")
    return (
        restore_raw_date(bronze_df)
        if RAW_DATE_COLUMN in bronze_df.columns
        else bronze_df
    )


def get_field_stats(spark: SparkSession, database: str, dataset: str) -> DataFrame:
    """Return each field ever loaded, the load that added it, and its row and non-empty counts."""
    added_in = _read_load_history(spark, f"{database}.{dataset}")["added_in"]
    stat_exprs = {
        field: (
            str(load_number),
            "count(*)",
            f"count_if(STRING({quoted(column_name(field))}) <> '')",
        )
        for field, load_number in added_in.items()
    }
    columns = ("field", "added_in", "row_count", "filled_count")
    if not stat_exprs:
        return spark.range(0).selectExpr(stack_expr({"": ("0", "0L", "0L")}, columns))
    return read_dataset(spark, database, dataset).selectExpr(
        stack_expr(stat_exprs, columns)
    )


def three_dataset_bronze_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load financials, institutions and failures from the feed and return totals per table.

    The totals are read back from the tables, so they reflect what was actually written.
    """
    database = ensure_database(spark, database)
    tables = load_direct_datasets(read_response_log(spark, data_dir), database)
    return union_with_labels(
        {name: _aggregate_load_totals(df) for name, df in tables.items()}, "table_name"
    )


def land_feed_as_ndjson(feed: Feed, root: str) -> None:
    """Write feed elements to NDJSON landing files, tagged with the ID of the run that fetched them.

    Each line must be a JSON object, so non-object elements are wrapped under a `VALUE` key.
    """
    element_map = f"coalesce({record_to_map('element')}, map('VALUE', element))"
    with_run_id = (
        f"map_concat(map('{RUN_ID_COLUMN}', CAST(run_id AS VARIANT)),"
        f" map_filter({element_map}, (name, value) -> name <> '{RUN_ID_COLUMN}'))"
    )
    land_ndjson(
        feed.elements.selectExpr("endpoint AS dataset", f"{with_run_id} AS element"),
        root,
    )


def ndjson_bronze_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Land four datasets as NDJSON, append the new files to bronze, and return totals per run."""
    database = ensure_database(spark, database)
    root = landing or f"{database_folder(spark, database)}/landing"
    land_feed_as_ndjson(
        read_feed(read_response_log(spark, data_dir), NDJSON_DATASETS), root
    )

    def load_new_files(dataset: str) -> DataFrame:
        # The second load is a no-op unless another producer landed files during the first.
        for _ in range(2):
            load_ndjson_columns(spark, root, database, dataset)
        return refresh_and_read_table(spark, f"{database}.{dataset}")

    tables = run_concurrently(
        spark, *(partial(load_new_files, name) for name in NDJSON_DATASETS)
    )
    projected_dfs = {
        name: _select_run_columns(df) for name, df in zip(NDJSON_DATASETS, tables)
    }
    return _aggregate_load_totals(
        union_with_labels(projected_dfs, "dataset"), by=["dataset", "run_id"]
    )


def document_bronze_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Stage all five datasets as JSON arrays and append the new files to bronze as raw documents.

    A malformed staged file aborts the load before any table is changed.
    """
    database = ensure_database(spark, database)
    root = stage or f"{database_folder(spark, database)}/stage"
    for dataset in DATASET_FIELDS:
        ensure_document_table(spark, database, dataset)
    feed = read_feed(read_response_log(spark, data_dir), DATASET_FIELDS)
    elements = feed.elements.withColumnRenamed("endpoint", "dataset")
    land_arrays(elements, root, order_by=["response_id", "element_no"])
    # The second load is a no-op unless another producer staged files during the first.
    for _ in range(2):
        load_documents(spark, root, database, strict=True)
    tables = {
        name: refresh_and_read_table(spark, document_table(database, name))
        for name in DATASET_FIELDS
    }
    documents = describe_documents(union_with_labels(tables, "dataset"), "raw_data")
    return documents.selectExpr(
        "dataset", "cert", "field_count", "raw_data", "source_file", "loaded_at"
    )


def describe_documents(documents: DataFrame, element_col: str) -> DataFrame:
    """Replace the variant `element_col` with `cert`, `field_count` and JSON text in `raw_data`."""
    return unwrap_records(documents, element_col).selectExpr(
        *(name for name in documents.columns if name != element_col),
        *aliased_exprs(
            cert=field_value("record", "CERT", "bigint"),
            field_count=field_count("record"),
            raw_data=f"to_json({element_col})",
        ),
    )


def _read_load_history(spark: SparkSession, table: str) -> dict[str, Any]:
    """Read a table's load count (`loads`) and the load that added each field (`added_in`)."""
    return json.loads(
        table_property(spark, table, _LOAD_HISTORY) or '{"loads": 0, "added_in": {}}'
    )


def _select_run_columns(rows: DataFrame) -> DataFrame:
    """Select `run_id`, `cert` and `asset`, substituting null for a missing `cert` or `asset`."""
    column_exprs = {
        name: name if name in rows.columns else "BIGINT(NULL)"
        for name in ("cert", "asset")
    }
    return rows.selectExpr(*aliased_exprs(run_id=RUN_ID_COLUMN, **column_exprs))


def _aggregate_load_totals(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return rows.groupBy(*by).agg(
        *aliased_columns(
            row_count="count(*)",
            bank_count="count(DISTINCT cert)",
            asset_total="sum(asset)",
        )
    )
