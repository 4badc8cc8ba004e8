"""Manage Parquet tables and views in the session catalog. Names have the form `database.table`."""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filinglake.functions.expressions import (
    aliased_exprs,
    quote_columns,
    literal,
    quoted,
)
from filinglake.sinks.journal import Journal
from filinglake.sources.tables import FILE_STATUS_COLUMNS, refresh_and_read_table
from filinglake.workspace import (
    hadoop_path,
    unique_folder_path,
    path_exists,
    unique_name,
)


def ensure_database(
    spark: SparkSession, database: str | None, location: str | None = None
) -> str:
    """Create a database if it does not exist and return its name.

    If `database` is None, create a uniquely named database in the shared folder for a trial run.
    """
    if database is None:
        database = unique_name("filings")
        location = location or unique_folder_path(spark, "database")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {_location_clause(location)}")
    return database


def database_folder(spark: SparkSession, database: str) -> str:
    """Return the storage location of a database."""
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def ensure_layer(spark: SparkSession, database: str, layer: str) -> str:
    """Create the database `<database>_<layer>` next to `database` and return its name."""
    location = f"{database_folder(spark, database).removesuffix('.db')}_{layer}"
    return ensure_database(spark, f"{database}_{layer}", location)


def ensure_table(
    spark: SparkSession,
    table: str,
    columns: Mapping[str, str],
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> bool:
    """Create a table with `columns` (name to type) if it does not exist. Return whether it is new.

    If the table is missing from the catalog but its folder exists, e.g. after a restart with
    Spark's in-memory catalog, it is re-registered with its existing data and any extra columns.
    """
    if spark.catalog.tableExists(table):
        return False
    database, _, name = table.rpartition(".")
    folder = location or f"{database_folder(spark, database)}/{name.lower()}"
    folder_exists = path_exists(spark, folder)
    comments = {}
    if folder_exists:
        stored_schema = _read_stored_schema(spark, folder)
        columns = dict(columns) | {
            c.name: c.dataType.simpleString() for c in stored_schema
        }
        comments = {
            c.name: c.metadata["comment"]
            for c in stored_schema
            if "comment" in c.metadata
        }
    definitions = _column_definitions(columns, comments)
    partition_clause = (
        f"PARTITIONED BY ({quote_columns(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({definitions})"
        f" USING parquet {partition_clause} {_location_clause(folder if folder_exists else location)}"
    )
    if folder_exists and partition_by:
        spark.catalog.recoverPartitions(table)
    return not folder_exists


def add_missing_columns(
    spark: SparkSession,
    table: str,
    columns: Mapping[str, str],
    comments: Mapping[str, str] | None = None,
) -> None:
    """Add any `columns` missing from a table. The new columns are null for existing rows."""
    existing = {name.lower() for name in refresh_and_read_table(spark, table).columns}
    if missing := {
        name: sql_type
        for name, sql_type in columns.items()
        if name.lower() not in existing
    }:
        spark.sql(
            f"ALTER TABLE {table} ADD COLUMNS ({_column_definitions(missing, comments or {})})"
        )


def write_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    schema_mode: str = "replace",
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
    properties: Mapping[str, str] | None = None,
    while_writing: Callable[[DataFrame], DataFrame] | None = None,
    gather: bool = True,
) -> DataFrame:
    """Overwrite a table, creating it if needed, and return the stored rows.

    With `schema_mode` "replace", the table takes the schema of `df`. With "merge", existing columns
    keep their order and are null if missing from `df`, and new columns are appended.
    `while_writing` is a transform that can validate or observe the rows within the write tasks.
    `gather=False` skips the shuffle on the partition columns. Each task then writes a file to
    every partition it has rows for.

    The data is written once, to a staging folder next to the table, and moved in only when all
    files are complete. A failed write therefore leaves the data, schema, comment and properties
    unchanged. The move is not atomic, so readers may briefly see partial data. `properties` are
    set after the move, so they can serve as a completion marker.
    """
    if schema_mode not in ("replace", "merge"):
        raise ValueError(f"schema_mode is 'replace' or 'merge', not {schema_mode!r}")
    spark = df.sparkSession
    is_new = ensure_table(spark, table, dict(df.dtypes), partition_by)
    if schema_mode == "merge" and not is_new:
        df = _align_columns(df, spark.table(table))
    partitioned_df = _rebalance(df, partition_by) if gather else df
    output_df = partitioned_df.transform(while_writing or (lambda x: x))
    if is_new:
        _populate_new_table(output_df, table)
    else:
        _replace_table(output_df, table, partition_by)
    for name, text in (column_comments or {}).items():
        spark.sql(
            f"ALTER TABLE {table} ALTER COLUMN {quoted(name)} {_comment_clause(text)}"
        )
    if comment:
        spark.sql(f"COMMENT ON TABLE {table} IS {literal(comment)}")
    if properties:
        set_properties(spark, table, properties)
    return spark.table(table).selectExpr(*map(quoted, df.columns))


def append_rows(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table, creating it if it does not exist."""
    writer = _rebalance(df, partition_by).write.format("parquet").mode("append")
    writer.saveAsTable(table, partitionBy=list(partition_by) or None)


def overwrite_partitions(
    df: DataFrame, table: str, rebalance_by: Sequence[str] = ()
) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite).

    An unpartitioned table is fully overwritten. Columns are matched by name, and those missing
    from `df` are null. Pass the partition columns as `rebalance_by` unless each task holds only
    a few partition values.
    """
    _insert_overwrite(_rebalance(df, rebalance_by), table, "dynamic")


def publish_view(
    spark: SparkSession,
    view: str,
    query: str,
    comment: str | None = None,
    column_comments: Mapping[str, str | None] | None = None,
) -> None:
    """Create or replace a view. `column_comments`, if given, must list all of its columns."""
    columns = ", ".join(
        f"{quoted(n)} {_comment_clause(c)}" for n, c in (column_comments or {}).items()
    )
    column_clause = f"({columns})" if columns else ""
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} {column_clause} {_comment_clause(comment)} AS {query}"
    )


def set_properties(
    spark: SparkSession, table: str, properties: Mapping[str, str]
) -> None:
    """Set the given table properties."""
    pairs = ", ".join(
        f"{literal(key)} = {literal(value)}" for key, value in properties.items()
    )
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({pairs})")


def describe_table(spark: SparkSession, table: str) -> dict[str, Any]:
    """Return a table's catalog metadata, including `columns`, `partition_columns` and `comment`."""
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").collect()[0][0])


def table_property(spark: SparkSession, table: str, key: str) -> str | None:
    """Return a table property, or None if the property or the table does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    return describe_table(spark, table).get("table_properties", {}).get(key)


def table_names(spark: SparkSession, database: str) -> list[str]:
    """Return the unqualified names of the tables and views in a database."""
    entries = spark.sql(f"SHOW TABLES IN {database}").collect()
    return [entry.tableName for entry in entries if not entry.isTemporary]


def table_files(spark: SparkSession, table: str) -> DataFrame:
    """Return the size (`_bytes`) and partition values of each data file without opening it."""
    metadata = describe_table(spark, table)
    partition_by = metadata.get("partition_columns", [])
    partitions_df = spark.table(table).select(*map(quoted, partition_by))
    if "location" not in metadata or not _has_files(spark, metadata["location"]):
        return partitions_df.selectExpr("0L AS _bytes", "*").limit(0)
    schema = StructType(
        [*StructType.fromDDL(FILE_STATUS_COLUMNS), *partitions_df.schema]
    )
    files_df = spark.read.format("binaryFile").schema(schema).load(metadata["location"])
    return files_df.selectExpr("length AS _bytes", *map(quoted, partition_by))


def _populate_new_table(df: DataFrame, table: str) -> None:
    """Write to a newly created table, and drop the table if the write fails."""
    try:
        _insert_overwrite(df, table, "static")
    except Exception:
        df.sparkSession.sql(f"DROP TABLE {table}")
        raise


def _replace_table(df: DataFrame, table: str, partition_by: Sequence[str]) -> None:
    spark = df.sparkSession
    metadata = describe_table(df.sparkSession, table)
    location = metadata["location"].rstrip("/")
    fs, staging_path = hadoop_path(spark, f"{location}.{unique_name('next')}")
    try:
        df.write.parquet(
            staging_path.toString(),
            partitionBy=list(partition_by) or None,
            compression=_compression_codec(spark),
        )
    except Exception:
        fs.delete(staging_path, True)
        raise
    # Discard any pending merge, since it applies to the data being replaced.
    Journal(spark, location).void()
    writer = _empty_like(df).write.format("parquet").mode("overwrite")
    if metadata["type"] == "EXTERNAL":
        writer = writer.option("path", location)
    writer.saveAsTable(table, partitionBy=list(partition_by) or None)
    for source_path in (status.getPath() for status in fs.listStatus(staging_path)):
        _, target_path = hadoop_path(spark, f"{location}/{source_path.getName()}")
        if source_path.getName() != "_SUCCESS" and not fs.rename(
            source_path, target_path
        ):
            raise OSError(f"could not move {source_path} into {table}")
    fs.delete(staging_path, True)
    if partition_by:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def _align_columns(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return `df` with the columns of `target_df` first. Columns in `df` keep their types."""
    source_columns = {name.lower(): quoted(name) for name in df.columns}
    target_exprs = {
        name: source_columns.pop(name.lower(), f"CAST(NULL AS {sql_type})")
        for name, sql_type in target_df.dtypes
    }
    return df.selectExpr(*aliased_exprs(**target_exprs), *source_columns.values())


def _has_files(spark: SparkSession, folder: str) -> bool:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return path_exists(spark, folder) and not reader.load(folder).isEmpty()


def _read_stored_schema(spark: SparkSession, folder: str) -> StructType:
    """Return the merged schema of the Parquet files under a folder (empty if there are none)."""
    if not _has_files(spark, folder):
        return StructType()
    return spark.read.parquet(folder, mergeSchema=True, recursiveFileLookup=True).schema


def _column_definitions(columns: Mapping[str, str], comments: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quoted(name)} {sql_type} {_comment_clause(comments.get(name))}"
        for name, sql_type in columns.items()
    )


def _empty_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the columns of `df` and no dependency on its sources."""
    null_exprs = {name: f"CAST(NULL AS {sql_type})" for name, sql_type in df.dtypes}
    return df.sparkSession.range(0, numPartitions=1).selectExpr(
        *aliased_exprs(**null_exprs)
    )


def _location_clause(path: str | None) -> str:
    return f"LOCATION {literal(path)}" if path else ""


def _comment_clause(text: str | None) -> str:
    return f"COMMENT {literal(text)}" if text is not None else ""


def _rebalance(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance on the partition columns to avoid small files while splitting skewed partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _compression_codec(spark: SparkSession) -> str:
    """Return the configured codec, or zstd, which compresses numeric data far better than Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def _insert_overwrite(df: DataFrame, table: str, mode: str) -> None:
    options = f"'partitionOverwriteMode' = '{mode}', 'compression' = '{_compression_codec(df.sparkSession)}'"
    df.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {table} WITH ({options}) BY NAME SELECT * FROM {{rows}}",
        rows=df,
    )
