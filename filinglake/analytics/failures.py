"""Bank failure analytics: resolution costs, failure rates and early warning indicators."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.functions.dates import parse_compact_date, quarter_number
from filinglake.functions.expressions import (
    aliased_exprs,
    label_or_unknown,
    aliased_columns,
    stack_expr,
)
from filinglake.functions.numbers import finite_or_null
from filinglake.operators.latest import keep_latest
from filinglake.plans.banks import get_failure_dates
from filinglake.plans.panel import PEER_GROUP_KEYS, get_current_filings
from filinglake.sources.tables import read_table

RISK_INDICATORS = ("nperfv", "rbc1rwaj", "roa")


def failure_cost_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failure counts, deposits and costs by year and resolution type.

    Notices are deduplicated to the latest version, since a resent notice may revise the cost.
    """
    notices = read_table(spark, data_dir, "bank_failures").drop("savr")
    failures = keep_latest(
        notices, ["cert", "name", "faildate"], ["record_seq"]
    ).selectExpr(
        "qbfdep",
        "asset",
        *aliased_exprs(
            fail_year=f"year({parse_compact_date('faildate')})",
            resolution=label_or_unknown("restype"),
            cost=finite_or_null("cost"),
        ),
    )
    loss_rate_filter = "FILTER (WHERE cost IS NOT NULL AND asset > 0)"
    return failures.groupBy("fail_year", "resolution").agg(
        *aliased_columns(
            failures="count(*)",
            deposit_total="sum(qbfdep)",
            cost_total="sum(cost)",
            loss_rate=f"sum(cost) {loss_rate_filter} / sum(DOUBLE(asset)) {loss_rate_filter}",
        )
    )


def failure_rate_by_peer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of banks in each year-end peer group that fail in the following year.

    Banks that had already failed by year end are excluded, and duplicate notices count once.
    """
    year_end_filings = read_table(spark, data_dir, "financials").where(
        "repdte LIKE '%1231'"
    )
    return (
        get_current_filings(year_end_filings, "peer_group_sort")
        .join(
            get_failure_dates(read_table(spark, data_dir, "bank_failures")),
            "cert",
            "left",
        )
        .where("fail_date IS NULL OR fail_date > report_date")
        .groupBy(*PEER_GROUP_KEYS)
        .agg(
            *aliased_columns(
                bank_count="count(*)",
                failed_count="count_if(year(fail_date) = year(report_date) + 1)",
            )
        )
        .selectExpr("*", "failed_count / bank_count AS failure_rate")
    )


def failure_run_up(spark: SparkSession, data_dir: str, quarters: int = 8) -> DataFrame:
    """Compare credit quality, capital and ROA in the quarters before failure with industry means.

    Filings are pre-aggregated by report date and quarters to failure. Each date's industry mean
    is derived from those partial aggregates, avoiding a second scan and a self-join.
    """
    quarters_to_failure = (
        f"{quarter_number('fail_date')} - {quarter_number('report_date')}"
    )
    partial_aggs = (
        get_current_filings(read_table(spark, data_dir, "financials"), *RISK_INDICATORS)
        .join(
            get_failure_dates(read_table(spark, data_dir, "bank_failures")),
            "cert",
            "left",
        )
        .groupBy(
            "report_date",
            *aliased_columns(
                quarters_before=f"IF({quarters_to_failure} BETWEEN 1 AND {quarters}, {quarters_to_failure}, NULL)"
            ),
        )
        .agg(
            *aliased_columns(
                **{f"{metric}_sum": f"sum({metric})" for metric in RISK_INDICATORS}
            ),
            *aliased_columns(
                **{f"{metric}_count": f"count({metric})" for metric in RISK_INDICATORS}
            ),
        )
    )
    unpivot_expr = stack_expr(
        {metric: (f"{metric}_sum", f"{metric}_count") for metric in RISK_INDICATORS},
        ("measure", "total", "filings"),
    )
    industry_window = "OVER (PARTITION BY report_date, measure)"
    return (
        partial_aggs.selectExpr("report_date", "quarters_before", unpivot_expr)
        .where("filings > 0")
        .selectExpr(
            "*",
            f"sum(total) {industry_window} / sum(filings) {industry_window} AS industry",
        )
        .where("quarters_before IS NOT NULL")
        .groupBy("quarters_before", "measure")
        .agg(
            *aliased_columns(
                bank_count="sum(filings)",
                failing_mean="sum(total) / sum(filings)",
                industry_mean="sum(industry * filings) / sum(filings)",
            )
        )
    )
