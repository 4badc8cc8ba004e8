"""Compact the small files that repeated appends leave in a partitioned table."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.functions.expressions import aliased_columns, quoted
from filinglake.sinks.merge import rewrite_partitions, recover_table
from filinglake.sinks.tables import describe_table, table_files
from filinglake.workspace import materialize, materialize_with_metrics, release

TARGET_FILE_BYTES = 128 * 2**20


def compact_table(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition that has more files than its size requires at `target_bytes` per file.

    Row values and other partitions are unchanged, and the next run recovers an interrupted one.
    Returns `files_before`, `bytes_before` and `files_after` for each value of the table's single
    partition column.
    """
    partition_by = describe_table(spark, table).get("partition_columns", [])
    if len(partition_by) != 1:
        raise ValueError(f"{table} must have exactly one partition column")
    table_df = recover_table(spark, table)
    # Structs with null fields compare equal, so wrapping the key makes the joins null-safe.
    partition_key = aliased_columns(_partition=f"struct({quoted(partition_by[0])})")

    def aggregate_file_stats(**agg_exprs: str) -> DataFrame:
        return (
            table_files(spark, table)
            .groupBy(*partition_key)
            .agg(*aliased_columns(**agg_exprs))
        )

    initial_stats_df, metrics = materialize_with_metrics(
        aggregate_file_stats(
            files_before="count(*)",
            bytes_before="sum(_bytes)",
            _needed=f"ceil(sum(_bytes) / {target_bytes})",
        ),
        files="sum(IF(files_before > _needed, _needed, 0))",
    )
    if metrics["files"]:
        plan_df = initial_stats_df.where("files_before > _needed").select(
            "_partition", "_needed"
        )
        chunk_hash = aliased_columns(
            _lot="xxhash64(_metadata.file_path, _metadata.row_index DIV 1024)"
        )
        hashed_df = table_df.select("*", *partition_key, *chunk_hash).join(
            plan_df, "_partition"
        )
        rewrite_partitions(
            hashed_df.selectExpr(
                *map(quoted, table_df.columns), "pmod(_lot, _needed) AS _file_no"
            ),
            table,
            partitions=plan_df.select("_partition.*"),
            files=metrics["files"],
        )
    stats_df = initial_stats_df.join(
        aggregate_file_stats(files_after="count(*)"), "_partition"
    )
    stats_df = materialize(
        stats_df.select("_partition.*", "files_before", "bytes_before", "files_after")
    )
    release(initial_stats_df)
    return stats_df
