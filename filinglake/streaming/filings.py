"""Streaming jobs over bronze filings that arrive as Parquet files in an inbox directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filinglake.datasets import MEASURES
from filinglake.functions.dates import to_utc_date
from filinglake.functions.expressions import (
    aliased_exprs,
    quote_columns,
    literal,
    aliased_columns,
)
from filinglake.jobs.incremental import merge_silver, repair_gold
from filinglake.jobs.layers import BRONZE_TABLE, GOLD_TABLE, SILVER_TABLE
from filinglake.operators.latest import keep_latest
from filinglake.operators.quality import count_violations
from filinglake.plans.banks import get_latest_institutions
from filinglake.plans.gold import bank_metrics, build_gold_metrics
from filinglake.plans.panel import get_dated_deliveries
from filinglake.plans.silver import (
    ARRIVAL_ORDER,
    FILING_KEY,
    SILVER_COLUMNS,
    SILVER_EXPECTATIONS,
    clean_measure,
    build_mergeable_filings,
    cast_filings,
)
from filinglake.sinks.merge import upsert
from filinglake.sinks.tables import (
    add_missing_columns,
    ensure_table,
    overwrite_partitions,
    publish_view,
    set_properties,
    table_property,
)
from filinglake.sources.tables import refresh_and_read_table
from filinglake.streaming.runner import read_filing_stream, run_stream
from filinglake.workspace import materialize, run_concurrently, staged

POSITIONS_VIEW = "bank_positions"
POSITION_UPDATES_TABLE = "bank_position_updates"
DAILY_EXPECTATIONS_TABLE = "daily_expectations"
DISTINCT_FILINGS_TABLE = "distinct_filings"
CAPITAL_ALERTS_TABLE = "capital_alerts"

# Maps each violation count column to its expectation.
MONITORED_EXPECTATIONS = {
    "null_assets": SILVER_EXPECTATIONS["non_null_assets"],
    "not_positive_assets": SILVER_EXPECTATIONS["positive_assets"],
    "null_report_date": SILVER_EXPECTATIONS["non_null_report_date"],
    "null_capital_ratio": SILVER_EXPECTATIONS["non_null_capital_ratio"],
}

_CURRENT_THROUGH_PROPERTY = "filinglake.current_through"


def refresh_on_arrival(
    spark: SparkSession, inbox: str, database: str, every: str | None = None
) -> StreamingQuery:
    """Append each batch to bronze, merge it into silver and recompute the affected gold rows.

    After every batch, silver and gold match a full rebuild from all data received so far. A table
    property on gold records that batch and is cleared while the next one is applied. If it is
    unset, as on the first batch or after a crash, both tables are rebuilt from bronze instead.
    Silver rows keep their `delivery_no`, so a batch's changes can be found without a join.
    """
    bronze, silver, gold = (
        f"{database}.{t}" for t in (BRONZE_TABLE, SILVER_TABLE, GOLD_TABLE)
    )
    # This stream is stateless, but sorts entire report dates. With one task per core, those sorts
    # would grow with the tables and spill, as would a sort over a full-sized Parquet split.
    partition_settings = {
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
        "spark.sql.files.maxPartitionBytes": "64m",
    }
    filing_stream = read_filing_stream(spark, inbox, partition_settings)
    delivery_column = {"delivery_no": "bigint"}
    ensure_table(
        spark, bronze, dict(filing_stream.dtypes) | delivery_column, ["delivery_no"]
    )
    typed_df = cast_filings(spark.table(bronze))
    for table, template_df in {
        silver: typed_df,
        gold: bank_metrics(typed_df.drop("record_seq")),
    }.items():
        ensure_table(spark, table, dict(template_df.dtypes), ["report_date"])
    add_missing_columns(spark, silver, delivery_column)

    def refresh_layers(batch_df: DataFrame, delivery_no: int) -> None:
        session = batch_df.sparkSession
        bronze_df = batch_df.selectExpr("*", f"{delivery_no}L AS delivery_no")
        if table_property(session, gold, _CURRENT_THROUGH_PROPERTY):
            set_properties(session, gold, {_CURRENT_THROUGH_PROPERTY: ""})
            _, merged_df = run_concurrently(
                session,
                lambda: overwrite_partitions(bronze_df, bronze),
                lambda: merge_silver(
                    bronze_df, silver, journal=False, keep=["delivery_no"]
                ),
            )
            repair_gold(
                merged_df.where(f"delivery_no = {delivery_no}"), gold, journal=False
            )
        else:
            overwrite_partitions(bronze_df, bronze)
            # Bronze is append-only, so this overwrites every existing report date partition.
            silver_df = build_mergeable_filings(
                session.table(bronze), keep=["delivery_no"]
            )
            overwrite_partitions(silver_df, silver)
            overwrite_partitions(
                build_gold_metrics(session.table(silver).select(*SILVER_COLUMNS)), gold
            )
        set_properties(session, gold, {_CURRENT_THROUGH_PROPERTY: str(delivery_no)})

    return run_stream(filing_stream, database, GOLD_TABLE, every, refresh_layers)


def track_positions(
    spark: SparkSession,
    inbox: str,
    database: str,
    every: str | None = None,
    compact_every: int = 32,
) -> StreamingQuery:
    """Maintain each bank's latest balance sheet and margin in the `bank_positions` view.

    A restatement of an older quarter never replaces a newer quarter. Each batch appends its changed
    positions to `bank_position_updates` under its own `delivery_no`, and the view selects the
    latest row per bank. Every `compact_every` batches, a full snapshot is written instead, and the
    next batch drops the partitions that precede the snapshot.
    """
    measures = ("asset", "dep", "roa", "nim")
    latest_filing_expr = (
        f"max(struct({quote_columns(['report_date', *ARRIVAL_ORDER, *measures])}))"
    )
    positions = (
        get_dated_deliveries(read_filing_stream(spark, inbox), *measures)
        .groupBy("cert")
        .agg(*aliased_columns(newest=latest_filing_expr, deliveries="count(*)"))
        .selectExpr("cert", "newest.*", "deliveries")
        .drop("ingested_at")
    )
    table = f"{database}.{POSITION_UPDATES_TABLE}"
    ensure_table(
        spark,
        table,
        dict(positions.dtypes) | {"delivery_no": "bigint"},
        ["delivery_no"],
    )
    latest_update_expr = (
        f"max_by(struct({quote_columns(positions.columns[1:])}), delivery_no)"
    )
    publish_view(
        spark,
        f"{database}.{POSITIONS_VIEW}",
        f"SELECT cert, latest.* FROM (SELECT cert, {latest_update_expr} AS latest FROM {table} GROUP BY cert)",
    )

    def append_position_updates(updates_df: DataFrame, delivery_no: int) -> None:
        session = updates_df.sparkSession
        delivery_no_expr = f"{delivery_no}L AS delivery_no"
        if delivery_no and delivery_no % compact_every == 0:
            existing_df = refresh_and_read_table(session, table).where(
                f"delivery_no < {delivery_no}"
            )
            combined_df = updates_df.union(existing_df.drop("delivery_no"))
            updates_df = keep_latest(combined_df, ["cert"], ["deliveries"])
        overwrite_partitions(updates_df.selectExpr("*", delivery_no_expr), table)
        if (previous_no := delivery_no - 1) > 0 and previous_no % compact_every == 0:
            superseded = range(max(previous_no - compact_every, 0), previous_no)
            partitions = ", ".join(
                f"PARTITION (delivery_no = {number})" for number in superseded
            )
            session.sql(f"ALTER TABLE {table} DROP IF EXISTS {partitions}")

    return run_stream(
        positions, database, POSITION_UPDATES_TABLE, every, append_position_updates
    )


def monitor_expectations(
    spark: SparkSession, inbox: str, database: str, every: str | None = None
) -> StreamingQuery:
    """Count rows and expectation violations per load day and source in `daily_expectations`."""
    violation_counts = {
        name: count_violations(expectation)
        for name, expectation in MONITORED_EXPECTATIONS.items()
    }
    daily_counts = (
        cast_filings(read_filing_stream(spark, inbox))
        .groupBy(*aliased_columns(load_day=to_utc_date("ingested_at")), "source")
        .agg(*aliased_columns(row_count="count(*)", **violation_counts))
    )
    return _upsert_streaming_aggregate(
        daily_counts,
        database,
        DAILY_EXPECTATIONS_TABLE,
        ["load_day", "source"],
        None,
        every,
    )


def pass_distinct_filings(
    spark: SparkSession, inbox: str, database: str, every: str | None = None
) -> StreamingQuery:
    """Append filings to `distinct_filings`, deduplicated across batches by key and measures.

    `dropDuplicates` would shuffle every duplicate of a filing to one task, whereas an aggregation
    deduplicates map-side first. It tracks the first and last batch that contained each filing,
    which are equal only when the filing is new.
    """
    table = f"{database}.{DISTINCT_FILINGS_TABLE}"
    measures = aliased_exprs(**{name: clean_measure(name) for name in MEASURES})
    filings = read_filing_stream(spark, inbox).selectExpr("repdte", "cert", *measures)
    ensure_table(
        spark, table, dict(filings.dtypes) | {"delivery_no": "bigint"}, ["delivery_no"]
    )
    flagged_filings = (
        filings.selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy(*filings.columns)
        .agg(*aliased_columns(is_new="min(batch_time) = max(batch_time)"))
    )

    def append_new_filings(batch_df: DataFrame, delivery_no: int) -> None:
        new_filings = batch_df.where("is_new").drop("is_new")
        overwrite_partitions(
            new_filings.selectExpr("*", f"{delivery_no}L AS delivery_no"), table
        )

    return run_stream(
        flagged_filings, database, DISTINCT_FILINGS_TABLE, every, append_new_filings
    )


def raise_capital_alerts(
    spark: SparkSession,
    inbox: str,
    database: str,
    institutions: DataFrame,
    threshold: float = 6.0,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a `capital_alerts` row for each filing ever received with a ratio below `threshold`.

    A restatement does not clear an alert. Bank names and states come from a snapshot of
    `institutions` taken when the stream starts.
    """
    institution_lookup = materialize(
        get_latest_institutions(institutions, "name", "stname")
    )
    alerts = (
        get_dated_deliveries(read_filing_stream(spark, inbox), "rbc1rwaj")
        .where(f"rbc1rwaj < {literal(float(threshold))}")
        .groupBy(*FILING_KEY)
        .agg(
            *aliased_columns(
                lowest_ratio="min(rbc1rwaj)", first_seen_at="min(ingested_at)"
            )
        )
        .join(institution_lookup, "cert", "left")
        .selectExpr("*", "year(report_date) AS report_year")
    )
    return _upsert_streaming_aggregate(
        alerts, database, CAPITAL_ALERTS_TABLE, FILING_KEY, "report_year", every
    )


def _upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    database: str,
    name: str,
    keys: Sequence[str],
    partition_column: str | None,
    every: str | None,
) -> StreamingQuery:
    """Write a streaming aggregate to a table, upserting only the keys that each batch changed."""
    table = f"{database}.{name}"
    columns = dict(aggregate_df.dtypes)
    ensure_table(
        aggregate_df.sparkSession,
        table,
        columns,
        [partition_column] if partition_column else [],
    )

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        # Stage the batch so the state is read only once. Merge outside the batch's session,
        # because stateful streams disable adaptive query execution and therefore skew handling.
        with staged(updates_df, aggregate_df.sparkSession) as staged_df:
            upsert(staged_df, table, keys)

    return run_stream(aggregate_df, database, name, every, upsert_batch)
