"""Incremental table updates that avoid a full rebuild. All jobs in this module are idempotent.

See `filinglake.sinks.merge` for the failures that `journal` protects against.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from filinglake.functions.expressions import (
    is_in_null_safe,
    quote_columns,
    literal,
    aliased_columns,
)
from filinglake.operators.latest import keep_latest
from filinglake.plans.banks import SNAPSHOT_ORDER
from filinglake.plans.gold import bank_metrics
from filinglake.plans.silver import (
    ARRIVAL_ORDER,
    DATE_FIRST_FILING_KEY,
    FILING_KEY,
    SILVER_COLUMNS,
    build_mergeable_filings,
    cast_filings,
)
from filinglake.sinks.merge import (
    IS_STORED_COLUMN,
    merge_into,
    replace_partitions,
    recover_table,
    upsert_latest,
)
from filinglake.sinks.tables import (
    ensure_table,
    overwrite_partitions,
    publish_view,
    write_table,
)
from filinglake.sources.tables import refresh_and_read_table
from filinglake.workspace import run_concurrently

MASTER_ATTRIBUTES = ("name", "city", "stname", "asset", "dep", "active")

_BANK_HISTORY_WINDOW = "(PARTITION BY cert ORDER BY report_date NULLS FIRST)"


def initialize_silver(bronze: DataFrame, table: str) -> DataFrame:
    """Overwrite `table` with silver rows, keeping the arrival order columns for `merge_silver`."""
    return write_table(build_mergeable_filings(bronze), table, ["report_date"])


def merge_silver(
    delivery: DataFrame, table: str, journal: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Upsert new, restated and late-arriving bronze rows into silver, creating `table` if needed.

    Older rows never overwrite newer ones. Only the report date partitions in `delivery` are
    updated, and their stored rows are returned. `keep` lists additional source columns to store.
    """
    filings = cast_filings(delivery, [*ARRIVAL_ORDER, *keep])
    ensure_table(delivery.sparkSession, table, dict(filings.dtypes), ["report_date"])
    return upsert_latest(
        filings, table, DATE_FIRST_FILING_KEY, ARRIVAL_ORDER, journal, gather=False
    )


def read_silver(spark: SparkSession, table: str) -> DataFrame:
    """Read a table maintained by `merge_silver`, in the standard column order."""
    return refresh_and_read_table(spark, table).selectExpr(
        *SILVER_COLUMNS, "record_seq"
    )


def backfill_silver(
    bronze: DataFrame, table: str, start_date: datetime.date, end_date: datetime.date
) -> None:
    """Rebuild only the silver partitions from `start_date` to `end_date`, inclusive."""
    spark = bronze.sparkSession
    # Valid yyyyMMdd strings sort chronologically, allowing predicate pushdown to the bronze scan.
    lower_bound, upper_bound = (
        literal(day.isoformat().replace("-", "")) for day in (start_date, end_date)
    )
    filings = build_mergeable_filings(
        bronze.where(f"repdte BETWEEN {lower_bound} AND {upper_bound}")
    )
    ensure_table(spark, table, dict(filings.dtypes), ["report_date"])
    recover_table(spark, table)
    rebalanced = filings.where("report_date IS NOT NULL").hint(
        "rebalance", "report_date"
    )
    observation = Observation()
    date_aggregates = aliased_columns(days="collect_set(STRING(report_date))")
    overwrite_partitions(rebalanced.observe(observation, *date_aggregates), table)

    rebuilt_dates = set(observation.get["days"])
    for (partition,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        day = partition.removeprefix("report_date=")
        if (
            start_date.isoformat() <= day <= end_date.isoformat()
            and day not in rebuilt_dates
        ):
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (report_date = {literal(day)}) (cert)"
                " SELECT NULL WHERE false"
            )


def compute_gold_upserts(
    gold: DataFrame, changes: DataFrame, with_unchanged: bool = False
) -> DataFrame:
    """Return the gold rows to upsert for new or restated silver rows, with their `change_type`.

    Changed rows are `inserted` or `replaced`. The bank's next row is a `follower`, because its
    period-over-period metrics depend on the changed row. Only banks in `changes` are recomputed,
    unless `with_unchanged` is set, which also returns all other rows with a null `change_type`.
    """
    if not with_unchanged:
        changed_banks = changes.selectExpr("cert AS _bank").distinct()
        gold = gold.join(
            changed_banks, gold["cert"].eqNullSafe(changed_banks["_bank"]), "left_semi"
        )
    metrics = bank_metrics(_apply_changes(gold, changes, SILVER_COLUMNS))
    metrics = metrics.selectExpr("* EXCEPT (change_type)", "change_type")
    return metrics if with_unchanged else metrics.where("change_type IS NOT NULL")


def repair_gold(changes: DataFrame, table: str, journal: bool = True) -> DataFrame:
    """Apply new or restated silver rows to a gold table and return the repaired rows.

    The repair plan is derived from the keys alone and stored in `<table>_repair_plan`. Affected
    partitions are rewritten in full, so their unchanged rows reuse the same shuffle, avoiding a
    join. The view `<table>_last_repair` exposes the repaired rows until the next repair.
    """
    spark = changes.sparkSession
    plan_table = f"{table}_repair_plan"
    view = f"{table}_last_repair"
    gold = recover_table(spark, table)
    # The struct distinguishes a prior row with a null date from a missing prior row.
    prior_expr = f"lag(struct(report_date)) OVER {_BANK_HISTORY_WINDOW} AS prior"
    plan = write_table(
        _apply_changes(gold, changes, FILING_KEY).selectExpr("*", prior_expr),
        plan_table,
    )
    write_filter, read_filter = _build_partition_filters(plan)
    partition_rows = compute_gold_upserts(
        gold.where(read_filter), changes, with_unchanged=True
    ).where(write_filter)
    replace_partitions(partition_rows.drop("change_type"), table, journal)
    repaired_rows_sql = f"""
        SELECT {", ".join(f"gold.{name}" for name in partition_rows.columns[:-1])}, plan.change_type
        FROM (SELECT * FROM {table} WHERE {write_filter}) AS gold JOIN {plan_table} AS plan
        ON gold.cert <=> plan.cert AND gold.report_date <=> plan.report_date
        WHERE plan.change_type IS NOT NULL"""
    if (
        spark.catalog.tableExists(view)
        and spark.catalog.getTable(view).tableType != "VIEW"
    ):
        # Legacy databases have a table with this name, which a view cannot replace.
        return write_table(spark.sql(repaired_rows_sql), view)
    publish_view(spark, view, repaired_rows_sql)
    return spark.table(view)


def merge_master(snapshots: DataFrame, table: str) -> None:
    """Upsert institution snapshots into a table with one current row per bank.

    Snapshots may arrive out of order. Banks missing from a later snapshot are retained. Rows with
    a null `cert` are quarantined in `<table>_rejects`.
    """
    spark = snapshots.sparkSession
    rejects = snapshots.where("cert IS NULL")
    banks = snapshots.where("cert IS NOT NULL").selectExpr(
        "cert", *MASTER_ATTRIBUTES, *SNAPSHOT_ORDER, "loaded_at AS first_loaded_at"
    )
    ensure_table(spark, table, dict(banks.dtypes))
    ensure_table(spark, f"{table}_rejects", dict(rejects.dtypes))
    run_concurrently(
        spark,
        lambda: merge_into(banks, table, _merge_latest_with_first_seen),
        lambda: upsert_latest(
            rejects, f"{table}_rejects", ["record_seq"], ["loaded_at"]
        ),
    )


def read_master(spark: SparkSession, table: str) -> DataFrame:
    """Read a table maintained by `merge_master`, dropping the internal `record_seq` column."""
    return refresh_and_read_table(spark, table).drop("record_seq")


def _apply_changes(
    gold: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply `changes` and return each filing's `columns` and `change_type` (null if unaffected)."""
    combined = gold.selectExpr(*columns, "false AS _changed").unionByName(
        changes.selectExpr(*columns, "true AS _changed")
    )
    # Both inputs have one row per filing, so all steps below can share a single shuffle by bank.
    exists_in_gold_expr = (
        "NOT min(_changed) OVER (PARTITION BY cert, report_date) AS _known"
    )
    merged = keep_latest(
        combined.repartition("cert").selectExpr("*", exists_in_gold_expr),
        FILING_KEY,
        ["_changed"],
    )
    change_type_expr = f"""CASE
        WHEN _changed THEN IF(_known, 'replaced', 'inserted')
        WHEN lag(_changed) OVER {_BANK_HISTORY_WINDOW} THEN 'follower'
    END"""
    return merged.selectExpr(*columns, f"{change_type_expr} AS change_type")


def _build_partition_filters(plan: DataFrame) -> tuple[str, str]:
    """Return predicates for the partitions to rewrite and those needed to recompute them.

    Each date is a partition, so the collected row count is bounded by the number of partitions.
    """
    aggregates = aliased_columns(
        repairs="count(change_type)", priors="collect_set(prior)"
    )
    partitions = (
        plan.groupBy("report_date").agg(*aggregates).where("repairs > 0").collect()
    )
    affected_dates = {partition.report_date for partition in partitions}
    prior_dates = {prior[0] for partition in partitions for prior in partition.priors}
    return is_in_null_safe("report_date", affected_dates), is_in_null_safe(
        "report_date", affected_dates | prior_dates
    )


def _merge_latest_with_first_seen(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    combined = stored.union(delivered)
    merged = combined.groupBy("cert").agg(
        *aliased_columns(
            newest=f"max(struct({quote_columns([*SNAPSHOT_ORDER, IS_STORED_COLUMN, *MASTER_ATTRIBUTES])}))",
            oldest=f"min(struct(first_loaded_at, NOT {IS_STORED_COLUMN} AS delivered))",
        )
    )
    return merged.selectExpr(
        "cert",
        *(f"newest.{name}" for name in (*MASTER_ATTRIBUTES, *SNAPSHOT_ORDER)),
        "oldest.first_loaded_at",
        f"newest.{IS_STORED_COLUMN} AND NOT oldest.delivered AS {IS_STORED_COLUMN}",
    )
