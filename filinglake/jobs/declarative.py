"""Declarative medallion layers that log expectation failures instead of flagging rows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from filinglake.functions.expressions import aliased_exprs, literal
from filinglake.jobs.layers import BRONZE_TABLE, GOLD_TABLE, SILVER_TABLE
from filinglake.operators.quality import evaluate_expectations
from filinglake.plans.bronze import FEED_ORDER, bronze_financials
from filinglake.plans.gold import bank_metrics
from filinglake.plans.silver import SILVER_EXPECTATIONS, build_silver_filings
from filinglake.sinks.tables import (
    append_rows,
    ensure_database,
    table_property,
    write_table,
)
from filinglake.sources.responses import read_feed, read_response_log
from filinglake.workspace import unique_name

EVENT_LOG_TABLE = "event_log"


@dataclass(frozen=True)
class Layer:
    """A table definition, with its transformation of the upstream data and its expectations."""

    table: str
    quality: str
    comment: str
    build: Callable[[DataFrame], DataFrame]
    expectations: Mapping[str, str] = field(default_factory=dict)


LAYERS = (
    Layer(
        BRONZE_TABLE,
        "bronze",
        "Every filing as the paged service delivered it, repeats included.",
        lambda responses: bronze_financials(
            read_feed(responses, ["financials"], timed=True)
        ),
    ),
    Layer(
        SILVER_TABLE,
        "silver",
        "The latest typed filing per bank and report date. Missed expectations are only logged.",
        lambda bronze_df: build_silver_filings(bronze_df, FEED_ORDER),
        SILVER_EXPECTATIONS,
    ),
    Layer(
        GOLD_TABLE,
        "gold",
        "Interest margin, size peer group and changes since the prior filing.",
        bank_metrics,
    ),
)


def refresh_layers(responses: DataFrame, database: str) -> str:
    """Rebuild all layers, append expectation counts to the event log, and return the refresh ID."""
    refresh_id = unique_name("refresh")
    df = responses
    for layer in LAYERS:
        df = write_table(
            layer.build(df),
            f"{database}.{layer.table}",
            comment=layer.comment,
            properties={"quality": layer.quality},
        )
        if layer.expectations:
            audit_columns = aliased_exprs(
                refresh_id=literal(refresh_id),
                logged_at="current_timestamp()",
                table_name=literal(layer.table),
            )
            events = evaluate_expectations(df, layer.expectations).selectExpr(
                *audit_columns, "*"
            )
            append_rows(events, f"{database}.{EVENT_LOG_TABLE}")
    return refresh_id


def summarize_refresh(spark: SparkSession, database: str, refresh_id: str) -> DataFrame:
    """Return each layer's row count and quality tag, plus the violations logged for a refresh."""
    events = spark.table(f"{database}.{EVENT_LOG_TABLE}")
    summaries = []
    for layer in LAYERS:
        table = f"{database}.{layer.table}"
        name_literal = literal(layer.table)
        metrics = spark.table(table).selectExpr(
            "'rows' AS metric", "count(*) AS row_count"
        )
        if layer.expectations:
            layer_events = events.where(
                f"refresh_id = {literal(refresh_id)} AND table_name = {name_literal}"
            )
            metrics = metrics.union(layer_events.selectExpr("expectation", "failed"))
        quality_tag = literal(table_property(spark, table, "quality"))
        summaries.append(
            metrics.selectExpr(
                f"{name_literal} AS table_name",
                "metric",
                f"{quality_tag} AS quality",
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def declarative_layers_refresh(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Refresh the bronze, silver and gold tables from the paginated feed and return a summary.

    The summary reports each table's row count as the `rows` metric and, for silver, the number of
    rows that fail each expectation. Failing rows are kept in the tables.
    """
    database = ensure_database(spark, database)
    refresh_id = refresh_layers(read_response_log(spark, data_dir), database)
    return summarize_refresh(spark, database, refresh_id)
