"""Audits of the bronze filings and the silver rows derived from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from filinglake.datasets import MEASURES
from filinglake.functions.dates import to_utc_date
from filinglake.functions.expressions import quote_columns, aliased_columns, stack_expr
from filinglake.operators.quality import evaluate_expectations, flag_rows, flag_summary
from filinglake.plans.panel import get_dated_deliveries, get_deliveries
from filinglake.plans.silver import (
    ARRIVAL_ORDER,
    FILING_KEY,
    SILVER_COLUMNS,
    SILVER_EXPECTATIONS,
    SILVER_FLAGS,
    build_silver_filings,
)
from filinglake.sources.tables import read_table

BATCH_KEY = ("batch_id", "source")


def quality_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver row count and the total for each data quality flag.

    Flags are counted after deduplication, so issues fixed by a restatement are excluded.
    """
    silver_df = _build_silver_for_rules(
        SILVER_FLAGS, read_table(spark, data_dir, "financials")
    )
    return flag_summary(flag_rows(silver_df, SILVER_FLAGS))


def expectation_metrics(
    spark: SparkSession,
    data_dir: str,
    expectations: Mapping[str, str] = SILVER_EXPECTATIONS,
) -> DataFrame:
    """Count the silver rows that pass and fail each expectation, by report date.

    `expectations` maps names to SQL conditions on the silver columns. A condition that evaluates
    to null counts as a failure.
    """
    silver_df = _build_silver_for_rules(
        expectations, read_table(spark, data_dir, "financials")
    )
    return evaluate_expectations(silver_df, expectations, by=["report_date"])


def load_audit_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's rows, banks, new filings and rows retained after deduplication.

    A high `row_count` with few `new_rows` or `surviving_rows` indicates mostly redelivered data.
    """
    deliveries_df = get_deliveries(
        read_table(spark, data_dir, "financials"), *BATCH_KEY
    )
    batch_stats_df = deliveries_df.groupBy(*BATCH_KEY).agg(
        *aliased_columns(
            row_count="count(*)",
            bank_count="count(DISTINCT cert)",
            oldest_date="min(report_date)",
            newest_date="max(report_date)",
        )
    )
    batch_keys = {
        version: [f"{version}.{name}" for name in BATCH_KEY]
        for version in ("earliest", "latest")
    }
    version_counts_df = (
        _get_first_and_last_versions(deliveries_df, BATCH_KEY)
        .selectExpr(stack_expr(batch_keys, ("delivery", *BATCH_KEY)))
        .groupBy(*BATCH_KEY)
        .agg(
            *aliased_columns(
                new_rows="count_if(delivery = 'earliest')",
                surviving_rows="count_if(delivery = 'latest')",
            )
        )
    )
    return batch_stats_df.join(version_counts_df, list(BATCH_KEY), "left").selectExpr(
        *BATCH_KEY,
        "row_count",
        "bank_count",
        "coalesce(new_rows, 0) AS new_rows",
        "coalesce(surviving_rows, 0) AS surviving_rows",
        "oldest_date",
        "newest_date",
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, signs and range of each raw measure, by report date.

    A sudden shift between dates suggests an upstream change of unit or sign. Deliveries are not
    deduplicated, and NaN and infinity count as missing.
    """
    deliveries_df = get_deliveries(read_table(spark, data_dir, "financials"), *MEASURES)
    profile_exprs = {measure: f"""struct(
            count(*) - count({measure}) AS missing_count,
            count_if({measure} = 0) AS zero_count,
            count_if({measure} < 0) AS negative_count,
            DOUBLE(min({measure})) AS min_value,
            DOUBLE(max({measure})) AS max_value,
            avg({measure}) AS mean_value)""" for measure in MEASURES}
    wide_df = deliveries_df.groupBy("report_date").agg(
        *aliased_columns(row_count="count(*)", **profile_exprs)
    )
    unpivot_expr = stack_expr(
        {measure: [measure] for measure in MEASURES}, ("measure", "profile")
    )
    return wide_df.selectExpr("report_date", "row_count", unpivot_expr).selectExpr(
        "report_date", "measure", "row_count", "profile.*"
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the initial arrival lag of filings and the impact of restatements, by report date.

    This indicates how reliable a quarter's initial figures are. Each filing's earliest and latest
    versions are compared: it is `restated` if any measure changed, and `regrouped` if its peer
    group changed.
    """
    compared_columns = (*MEASURES, "peer_group_sort")
    deliveries_df = get_dated_deliveries(
        read_table(spark, data_dir, "financials"), *compared_columns
    )
    unchanged_condition = " AND ".join(
        f"earliest.{name} <=> latest.{name}" for name in MEASURES
    )
    return (
        _get_first_and_last_versions(deliveries_df, compared_columns)
        .groupBy("report_date")
        .agg(
            *aliased_columns(
                filings="count(*)",
                restated=f"count_if(NOT ({unchanged_condition}))",
                regrouped="count_if(earliest.peer_group_sort <> latest.peer_group_sort)",
                asset_moved="coalesce(sum(abs(latest.asset - earliest.asset)), 0)",
                avg_days_to_arrive=f"avg(datediff({to_utc_date('earliest.ingested_at')}, report_date))",
            )
        )
    )


def _build_silver_for_rules(rules: Mapping[str, str], bronze: DataFrame) -> DataFrame:
    """Build silver filings, pruned to `report_date` and the columns referenced by the rules."""
    rules_sql = " ".join(["report_date", *rules.values()]).lower()
    return build_silver_filings(
        bronze, columns=[name for name in SILVER_COLUMNS if name in rules_sql]
    )


def _get_first_and_last_versions(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    version_struct = f"struct({quote_columns([*ARRIVAL_ORDER, *columns])})"
    return rows.groupBy(*FILING_KEY).agg(
        *aliased_columns(
            earliest=f"min({version_struct})", latest=f"max({version_struct})"
        )
    )
