"""Load each file in a landing directory exactly once, as whole documents with lineage columns."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filinglake.functions.expressions import (
    aliased_exprs,
    aliased_columns,
    sanitize_identifier,
    sanitize_identifier_expr,
)
from filinglake.reporting import warn_rows
from filinglake.sinks.tables import database_folder, ensure_table, overwrite_partitions
from filinglake.sources.landing import (
    LINEAGE_COLUMNS,
    Delivery,
    MalformedFileError,
    list_files,
)
from filinglake.sources.tables import refresh_and_read_table
from filinglake.streaming.runner import read_file_stream, run_stream
from filinglake.workspace import (
    ensure_folder,
    materialize_with_metrics,
    release,
    run_concurrently,
)

LOAD_LOG_TABLE = "load_log"
QUARANTINE_TABLE = "quarantine"

DOCUMENT_COLUMNS = {
    "raw_data": "variant",
    "source_file": "string",
    "loaded_at": "timestamp_ntz",
    "file_id": "bigint",
    "element_no": "bigint",
    "load_no": "bigint",
}

LOAD_LOG_COLUMNS = {
    "path": "string",
    "file_id": "bigint",
    "source_file": "string",
    "dataset": "string",
    "loaded_at": "timestamp_ntz",
    "status": "string",
    "rows_loaded": "bigint",
    "load_no": "bigint",
}

# Columns that sort a document table's rows in arrival order.
LOADED_ORDER = ("loaded_at", "file_id", "source_file", "element_no")


def document_table(database: str, dataset: str) -> str:
    """Return the qualified name of a dataset's document table."""
    return f"{database}.{sanitize_identifier(dataset)}_documents"


def ensure_document_table(spark: SparkSession, database: str, dataset: str) -> str:
    """Create a dataset's document table if it does not exist, and return its name."""
    table = document_table(database, dataset)
    location = (
        f"{_documents_folder(spark, database)}/dataset={sanitize_identifier(dataset)}"
    )
    ensure_table(spark, table, DOCUMENT_COLUMNS, ["load_no"], location)
    return table


def load_documents(
    spark: SparkSession,
    root: str,
    database: str,
    strict: bool = False,
    listing: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append elements from new files of either layout to their datasets' tables as raw documents.

    Every file is recorded in the `load_log` table. A malformed file adds no documents: its text
    goes to the `quarantine` table or, with `strict`, the load fails before anything is written.
    """
    ensure_folder(spark, root)
    load_log = f"{database}.{LOAD_LOG_TABLE}"
    ensure_table(spark, load_log, LOAD_LOG_COLUMNS, ["load_no"])

    def load_batch(new_files: DataFrame, load_no: int) -> None:
        session = new_files.sparkSession
        logged_files = refresh_and_read_table(session, load_log).where(
            f"load_no < {load_no} AND rows_loaded = 0"
        )
        empty_files = (
            list_files(session, root)
            .where("file_size = 0")
            .join(logged_files, "path", "left_anti")
        )
        delivery = Delivery.of(root, new_files.union(empty_files), listing)
        _store_load(delivery, database, load_no, strict)
        release(delivery.files)

    return run_stream(
        read_file_stream(spark, root), database, LOAD_LOG_TABLE, every, load_batch
    )


def audit_load_log(spark: SparkSession, database: str) -> DataFrame:
    """Return the load log with each file's `rows_loaded` recomputed from the document tables."""
    logged_files = refresh_and_read_table(spark, f"{database}.{LOAD_LOG_TABLE}")
    ensure_folder(spark, folder := _documents_folder(spark, database))
    schema = "file_id bigint, source_file string, dataset string, load_no bigint"
    documents = spark.read.schema(schema).parquet(folder)
    file_key = ("file_id", "source_file", "load_no")
    entries = logged_files.selectExpr(
        *file_key,
        f"{sanitize_identifier_expr('dataset')} AS folder",
        "dataset",
        "status",
        "0 AS documents",
    ).union(documents.selectExpr(*file_key, "dataset", "NULL", "NULL", "1"))
    aggregates = aliased_columns(
        dataset="max(dataset)", status="max(status)", rows_loaded="sum(documents)"
    )
    return (
        entries.groupBy(*file_key, "folder").agg(*aggregates).drop("load_no", "folder")
    )


def _store_load(delivery: Delivery, database: str, load_no: int, strict: bool) -> None:
    """Write one load's documents and quarantined files, then record the load in the load log.

    Files are read twice, once to validate and once to write, so their contents do not have to be
    cached in between.
    """
    validation_results, metrics = materialize_with_metrics(
        delivery.verdicts(),
        rejected="min(IF(elements IS NULL, source_file, NULL))",
        # Safe to collect: each dataset is a table, so the set is bounded by the catalog size.
        datasets="collect_set(dataset)",
    )
    if strict and metrics["rejected"] is not None:
        raise MalformedFileError(f"malformed files, such as {metrics['rejected']}")
    spark = validation_results.sparkSession
    load_no_expr = f"{load_no}L AS load_no"

    def quarantine_malformed_files() -> None:
        if metrics["rejected"] is not None:
            rejected_files = validation_results.where("elements IS NULL")
            table = f"{database}.{QUARANTINE_TABLE}"
            warn_rows(
                "Malformed files that were quarantined",
                rejected_files.select("dataset", "source_file"),
            )
            parts = delivery.parts(rejected_files).selectExpr("*", load_no_expr)
            ensure_table(spark, table, dict(parts.dtypes), ["load_no"])
            overwrite_partitions(parts.hint("rebalance"), table)

    def append_documents() -> None:
        create_actions = (
            partial(ensure_document_table, spark, database, d)
            for d in metrics["datasets"]
        )
        tables = run_concurrently(spark, *create_actions)
        parts = delivery.parsed(validation_results.where("elements > 0")).selectExpr(
            "*", load_no_expr
        )
        _store_documents(parts, database)
        for table in tables:
            spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (load_no = {load_no})"
            )

    run_concurrently(spark, append_documents, quarantine_malformed_files)
    outcome_exprs = aliased_exprs(
        status="IF(elements IS NULL, 'rejected', 'loaded')",
        rows_loaded="coalesce(elements, 0)",
    )
    log_entries = validation_results.selectExpr(
        "path", *LINEAGE_COLUMNS, *outcome_exprs, load_no_expr
    )
    overwrite_partitions(log_entries, f"{database}.{LOAD_LOG_TABLE}")
    release(validation_results)


def _documents_folder(spark: SparkSession, database: str) -> str:
    return f"{database_folder(spark, database)}/landed_documents"


def _store_documents(parts: DataFrame, database: str) -> None:
    """Write all document tables with a single partitioned write to their shared parent directory."""
    documents = (
        parts.selectExpr("*", "posexplode(elements) AS (position, raw_data)")
        .selectExpr("*", "part_start + position AS element_no")
        .selectExpr(
            f"{sanitize_identifier_expr('dataset')} AS dataset", *DOCUMENT_COLUMNS
        )
        # Rebalance to split up very large input files and coalesce small ones.
        .hint("rebalance")
    )
    documents.write.option("partitionOverwriteMode", "dynamic").parquet(
        _documents_folder(parts.sparkSession, database),
        mode="overwrite",
        partitionBy=["dataset", "load_no"],
    )
