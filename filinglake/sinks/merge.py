"""Merge deliveries into tables with at most one partition column, one merge at a time.

Parquet does not support updates, so a merge rewrites the partitions that a delivery affects.
Overwriting a partition is not atomic and may destroy the only copy of its rows, so the merged rows
are first staged in a write-ahead journal. If a merge is interrupted while copying them to the
table, the next merge replays the journal first.

Callers that can rebuild the table after a crash may pass `journal=False` to skip the extra write.
`gather=False` skips the final shuffle that repartitions the merged rows by the partition column.
Each task then writes a file to every partition that it has rows for.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from filinglake.functions.expressions import (
    aliased_exprs,
    is_in_null_safe,
    quote_columns,
    aliased_columns,
    quoted,
)
from filinglake.operators.latest import keep_latest
from filinglake.sinks.journal import Journal
from filinglake.sinks.tables import describe_table, overwrite_partitions
from filinglake.sources.tables import refresh_and_read_table

# During a merge, this column is true for stored rows and false for incoming rows.
IS_STORED_COLUMN = "_stored"


def recover_table(spark: SparkSession, table: str) -> DataFrame:
    """Complete any interrupted merge into the table and return its rows."""
    return _Target.of(spark, table).settled_rows()


def merge_into(
    delivery: DataFrame,
    table: str,
    resolve_conflicts: Callable[[DataFrame, DataFrame], DataFrame],
    journal: bool = True,
    gather: bool = True,
) -> DataFrame:
    """Merge a delivery that has the table's columns and return the affected partitions' rows.

    `resolve_conflicts` receives the stored rows of those partitions and the incoming rows, both
    tagged with `IS_STORED_COLUMN`, and returns the rows to keep.
    """
    target = _Target.of(delivery.sparkSession, table)
    partition_filter = target.partitions_of(delivery)
    stored_df = target.settled_rows().where(partition_filter)
    cast_exprs = {
        name: f"CAST({quoted(name)} AS {sql_type})"
        for name, sql_type in stored_df.dtypes
    }
    merged_df = resolve_conflicts(
        stored_df.selectExpr("*", f"true AS {IS_STORED_COLUMN}"),
        delivery.selectExpr(
            *aliased_exprs(**cast_exprs), f"false AS {IS_STORED_COLUMN}"
        ),
    )
    repartition_by = target.partition_by if gather else ()
    if journal:
        target.publish_through_journal(merged_df, repartition_by)
    else:
        overwrite_partitions(merged_df.drop(IS_STORED_COLUMN), table, repartition_by)
    return target.spark.table(table).where(partition_filter)


def upsert_latest(
    delivery: DataFrame,
    table: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    journal: bool = True,
    gather: bool = True,
) -> DataFrame:
    """Insert new keys and replace a stored row only if the incoming row is later by `order_by`.

    Key matching is null-safe. Deliveries may contain duplicate keys, arrive out of order or be
    replayed. The keys must determine the partition.
    """

    def resolve_conflicts(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return keep_latest(
            stored_df.union(incoming_df), keys, [*order_by, IS_STORED_COLUMN]
        )

    return merge_into(delivery, table, resolve_conflicts, journal, gather)


def upsert(
    delivery: DataFrame, table: str, keys: Sequence[str], journal: bool = True
) -> DataFrame:
    """Insert new keys and replace matching stored rows. Keys must be unique in the delivery."""

    def resolve_conflicts(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        join_condition = F.expr(
            " AND ".join(f"old.{key} <=> new.{key}" for key in map(quoted, keys))
        )
        unmatched_df = stored_df.alias("old").join(
            incoming_df.alias("new"), join_condition, "left_anti"
        )
        return unmatched_df.union(incoming_df)

    return merge_into(delivery, table, resolve_conflicts, journal)


def replace_partitions(rows: DataFrame, table: str, journal: bool = True) -> None:
    """Overwrite the partitions present in `rows`, without a shuffle.

    The rows are computed once and may be read from the table itself, provided that any
    interrupted merge has been recovered.
    """
    if journal:
        with _Target.of(rows.sparkSession, table).journal.holding(rows) as staged_df:
            overwrite_partitions(staged_df, table)
    else:
        overwrite_partitions(rows, table)


def rewrite_partitions(
    rows: DataFrame, table: str, partitions: DataFrame, files: int
) -> None:
    """Overwrite the given partitions with their `rows`, which may be read from the table itself.

    Each partition gets one file per value of the extra `_file_no` column, `files` in total.
    """
    target = _Target.of(rows.sparkSession, table)
    with target.journal.holding(
        rows.where(target.partitions_of(partitions))
    ) as staged_df:
        repartitioned_df = staged_df.repartition(
            files, *target.partition_by, "_file_no"
        )
        overwrite_partitions(repartitioned_df.drop("_file_no"), table)


@dataclass(frozen=True)
class _Target:
    """The target table of a merge."""

    spark: SparkSession
    table: str
    partition_by: Sequence[str]
    journal: Journal

    @classmethod
    def of(cls, spark: SparkSession, table: str) -> "_Target":
        metadata = describe_table(spark, table)
        partition_by = metadata.get("partition_columns", [])
        if len(partition_by) > 1:
            raise ValueError(f"{table} has more than one partition column")
        return cls(spark, table, partition_by, Journal(spark, metadata["location"]))

    def settled_rows(self) -> DataFrame:
        if self.journal.is_pending():
            pending_df = self.journal.read(self.spark.table(self.table).schema)
            overwrite_partitions(pending_df, self.table, self.partition_by)
            self.journal.void()
        return refresh_and_read_table(self.spark, self.table)

    def partitions_of(self, rows: DataFrame) -> str:
        """Return a SQL predicate matching the partitions present in `rows`.

        Collecting the values is safe because there are no more than the catalog has to hold.
        """
        if not self.partition_by:
            return "true"
        return self._condition(rows.selectExpr(*self.partition_by).distinct().collect())

    def publish_through_journal(
        self, merged_df: DataFrame, repartition_by: Sequence[str]
    ) -> None:
        """Journal the merged rows, then overwrite the partitions where an incoming row was kept."""
        observation = Observation()
        partition_expr = f"struct({quote_columns(self.partition_by) or 'true'})"
        metrics = aliased_columns(
            partitions=f"collect_set(IF({IS_STORED_COLUMN}, NULL, {partition_expr}))"
        )
        with self.journal.holding(
            merged_df.observe(observation, *metrics).drop(IS_STORED_COLUMN)
        ) as staged_df:
            if changed_partitions := observation.get["partitions"]:
                partition_filter = (
                    self._condition(changed_partitions) if self.partition_by else "true"
                )
                overwrite_partitions(
                    staged_df.where(partition_filter), self.table, repartition_by
                )

    def _condition(self, partitions: Iterable[Row]) -> str:
        return is_in_null_safe(
            quoted(self.partition_by[0]), {partition[0] for partition in partitions}
        )
