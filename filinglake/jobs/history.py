"""History and dimension tables that track changes to filings and banks over time."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.datasets import MEASURES
from filinglake.functions.expressions import (
    aliased_exprs,
    quote_columns,
    aliased_columns,
    concat_matching_names,
)
from filinglake.operators.versions import build_versions
from filinglake.plans.banks import (
    get_daily_states,
    get_failure_dates,
    get_latest_institutions,
)
from filinglake.plans.panel import get_current_filings, get_dated_deliveries
from filinglake.plans.silver import ARRIVAL_ORDER, FILING_KEY
from filinglake.sinks.tables import ensure_database, write_table
from filinglake.sources.tables import read_table
from filinglake.workspace import materialize

TRACKED_COLUMNS = ("instname", "class", "pcity", "pstalp")
SNAPSHOT_DIFF_COLUMNS = ("active", "city", "name", "stname")


def filing_versions(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write every version of each filing with its validity interval and delivery count.

    Silver keeps only the latest version; this table keeps the full history. A new version starts
    when any measure differs from the previous delivery, even if it reverts to earlier values.
    """
    deliveries = get_dated_deliveries(
        read_table(spark, data_dir, "financials"), *MEASURES
    )
    history = build_versions(
        deliveries, FILING_KEY, ARRIVAL_ORDER, list(MEASURES)
    ).selectExpr(
        *FILING_KEY,
        "version_no",
        "record_seq",
        "asset",
        "netinc",
        "ingested_at AS valid_from",
        "valid_to",
        "observations AS deliveries",
    )
    return write_table(history, f"{ensure_database(spark, database)}.filing_versions")


def bank_attribute_intervals(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 bank dimension that tracks name, class and location.

    `valid_from` is inclusive. `valid_to` is exclusive, and null for the current row. If a bank has
    multiple events on the same day, the last one is used.
    """
    daily_states = get_daily_states(
        read_table(spark, data_dir, "bank_history"), *TRACKED_COLUMNS
    )
    # Skew handling is unnecessary because each bank has at most one row per calendar day.
    intervals = build_versions(
        daily_states, ["cert"], ["event_date"], TRACKED_COLUMNS, hot_key_rows=None
    )
    dimension = intervals.selectExpr(
        "cert", "event_date AS valid_from", "valid_to", *TRACKED_COLUMNS
    )
    return write_table(
        dimension, f"{ensure_database(spark, database)}.bank_attribute_intervals"
    )


def institution_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the banks added, removed or changed in each master data snapshot.

    Each row is emitted twice: as the current value for its own snapshot and as the previous value
    for the next. A single aggregation then deduplicates the rows and pairs the two values.
    """
    institutions = read_table(spark, data_dir, "institutions")
    unpivot_expr = (
        "stack(2, loaded_at, true, next_at, false) AS (compared_at, is_later)"
    )
    snapshot_pairs = (
        institutions.where("cert IS NOT NULL")
        .join(materialize(_build_snapshot_timeline(institutions)), "loaded_at")
        .selectExpr(
            "cert",
            unpivot_expr,
            f"struct(record_seq, {quote_columns(SNAPSHOT_DIFF_COLUMNS)}) AS entry",
        )
        .where("compared_at IS NOT NULL")
        .groupBy("compared_at", "cert")
        .agg(
            *aliased_columns(
                later="max(IF(is_later, entry, NULL))",
                earlier="max(IF(is_later, NULL, entry))",
            )
        )
    )
    changed_fields_expr = concat_matching_names(
        {name: f"NOT later.{name} <=> earlier.{name}" for name in SNAPSHOT_DIFF_COLUMNS}
    )
    changes = snapshot_pairs.selectExpr(
        "compared_at AS loaded_at",
        "cert",
        *aliased_exprs(
            change_type="IF(earlier IS NULL, 'added', IF(later IS NULL, 'removed', 'changed'))",
            changed_fields=f"IF(earlier IS NULL OR later IS NULL, NULL, {changed_fields_expr})",
        ),
    )
    return changes.where("changed_fields IS DISTINCT FROM ''")


def bank_latest_profile(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write one profile per bank with its master data, latest financials and failure date.

    Every bank in the master data gets a row, with nulls where it has no filing or failure.
    """
    master = get_latest_institutions(
        read_table(spark, data_dir, "institutions"), "name", "stname", "active"
    )
    filing_summary = (
        get_current_filings(
            read_table(spark, data_dir, "financials"), "asset", "roa", "nim"
        )
        .groupBy("cert")
        .agg(
            *aliased_columns(
                newest="max(struct(report_date, asset, roa, nim))", quarters="count(*)"
            )
        )
    )
    profiles = (
        master.join(filing_summary, "cert", "left")
        .join(
            get_failure_dates(read_table(spark, data_dir, "bank_failures")),
            "cert",
            "left",
        )
        .selectExpr(
            *master.columns,
            "newest.*",
            "coalesce(quarters, 0) AS quarters_filed",
            "fail_date",
        )
    )
    return write_table(profiles, f"{ensure_database(spark, database)}.bank_profiles")


def _build_snapshot_timeline(institutions: DataFrame) -> DataFrame:
    """Return one row per snapshot, with the next snapshot's timestamp as `next_at`.

    The snapshot window is partitioned by day, so the unpartitioned window, which runs in a single
    task, processes at most one row per calendar day.
    """
    snapshots = institutions.selectExpr("loaded_at").distinct()
    snapshots = snapshots.selectExpr("*", "DATE(loaded_at) AS day")
    days = snapshots.groupBy("day").agg(*aliased_columns(first_at="min(loaded_at)"))
    days = days.selectExpr("day", "lead(first_at) OVER (ORDER BY day) AS after_day")
    next_in_day_expr = "lead(loaded_at) OVER (PARTITION BY day ORDER BY loaded_at)"
    return snapshots.join(days, "day").selectExpr(
        "loaded_at", f"coalesce({next_in_day_expr}, after_day) AS next_at"
    )
