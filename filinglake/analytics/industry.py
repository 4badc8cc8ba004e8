"""Industry-wide quarterly banking metrics."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.functions.dates import to_utc_date
from filinglake.functions.expressions import (
    aliased_exprs,
    label_or_unknown,
    aliased_columns,
)
from filinglake.functions.registry import register_sql_functions
from filinglake.operators.latest import keep_latest
from filinglake.operators.top import top_n_per_group
from filinglake.plans.banks import get_latest_institutions
from filinglake.plans.gold import summarize_latest_periods
from filinglake.plans.panel import (
    BANK_SERIES,
    get_current_filings,
    get_latest_filings,
    get_quarterly_deliveries,
)
from filinglake.plans.silver import ARRIVAL_ORDER, FILING_KEY
from filinglake.sources.tables import read_table


def latest_quarter_summary(
    spark: SparkSession, data_dir: str, periods: int = 5
) -> DataFrame:
    """Return bank count and mean margin, non-performing ratio and ROA for the latest report dates.

    This is the top-level industry summary. Filings with a null margin are excluded. Means are
    unweighted and rounded to four decimal places, and rows are sorted by date descending.
    """
    filings = get_latest_filings(
        read_table(spark, data_dir, "financials"), "nim", "nperfv", "roa"
    )
    return summarize_latest_periods(
        filings.withColumnRenamed("nperfv", "npl_ratio"), periods
    )


def quarter_label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum assets, deposits and loans by calendar quarter label, such as 2024-Q1.

    The label comes from the SQL function `quarter_label`, which remains registered in the session.
    """
    register_sql_functions(spark, "quarter_label")
    filings = get_latest_filings(
        read_table(spark, data_dir, "financials"), "asset", "dep", "lnlsnet"
    )
    labelled = filings.selectExpr("*", "quarter_label(report_date) AS quarter_label")
    return labelled.groupBy("quarter_label").agg(
        *aliased_columns(
            filings="count(*)",
            bank_count="count(DISTINCT cert)",
            asset_total="sum(asset)",
            deposit_total="sum(dep)",
            loan_total="sum(lnlsnet)",
        )
    )


def summary_as_known_at(
    spark: SparkSession, data_dir: str, first_year: int = 2016, last_year: int = 2026
) -> DataFrame:
    """Return the quarterly summary as of each 1 January, excluding later filings and restatements.

    Each filing version is valid for a range of annual snapshots. Versions are pre-aggregated by
    validity range, so only the aggregates are exploded by year, not the individual filings.
    """
    deliveries = get_quarterly_deliveries(
        read_table(spark, data_dir, "financials"), "asset", "nim", "roa"
    )
    known_from = f"greatest(year({to_utc_date('ingested_at')}) + 1, {first_year})"
    versions = deliveries.selectExpr("*", f"{known_from} AS known_from").where(
        f"known_from <= {last_year}"
    )
    next_known_from = (
        "lead(known_from) OVER (PARTITION BY cert, report_date ORDER BY known_from)"
    )
    range_totals = (
        keep_latest(versions, [*FILING_KEY, "known_from"], ARRIVAL_ORDER)
        .selectExpr("*", f"coalesce({next_known_from} - 1, {last_year}) AS known_to")
        .groupBy("report_date", "known_from", "known_to")
        .agg(
            *aliased_columns(
                banks="count(*)",
                assets="sum(asset)",
                nim_sum="sum(nim)",
                nim_count="count(nim)",
                roa_sum="sum(roa)",
                roa_count="count(roa)",
            )
        )
    )
    return (
        range_totals.selectExpr("*", "explode(sequence(known_from, known_to)) AS year")
        .groupBy(*aliased_columns(as_of="make_date(year, 1, 1)"), "report_date")
        .agg(
            *aliased_columns(
                bank_count="sum(banks)",
                asset_total="sum(assets)",
                avg_nim="try_divide(sum(nim_sum), sum(nim_count))",
                avg_roa="try_divide(sum(roa_sum), sum(roa_count))",
            )
        )
    )


def largest_banks_per_quarter(
    spark: SparkSession, data_dir: str, banks: int = 10
) -> DataFrame:
    """Return each quarter's largest banks with individual and cumulative shares of total assets.

    Only filings with positive assets are included. Ties are broken by ascending `cert`.
    """
    filings = get_current_filings(
        read_table(spark, data_dir, "financials"), "asset"
    ).where("asset > 0")
    totals = filings.groupBy("report_date").agg(
        *aliased_columns(total="sum(DOUBLE(asset))")
    )
    top_banks = top_n_per_group(
        filings, ["report_date"], "asset DESC, cert", banks, rank="size_rank"
    )
    cumulative_assets = (
        "sum(DOUBLE(asset)) OVER (PARTITION BY report_date ORDER BY size_rank)"
    )
    return top_banks.join(totals, "report_date").selectExpr(
        "report_date",
        "size_rank",
        "cert",
        "asset",
        *aliased_exprs(
            asset_share="asset / total", cumulative_share=f"{cumulative_assets} / total"
        ),
    )


def state_deposit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deposit concentration (HHI and top-three share) by state and quarter.

    Shares are in percent, so the Herfindahl-Hirschman index (the sum of squared shares) is 10,000
    for a monopoly. For all quarters, a bank's state comes from its latest master record and
    defaults to UNKNOWN. Only filings with positive deposits are included.
    """
    market_keys = ["state", "report_date"]
    deposits = (
        get_current_filings(read_table(spark, data_dir, "financials"), "dep")
        .where("dep > 0")
        .join(
            get_latest_institutions(
                read_table(spark, data_dir, "institutions"), "stname"
            ),
            "cert",
            "left",
        )
        .selectExpr(f"{label_or_unknown('stname')} AS state", "report_date", "dep")
    )
    totals = deposits.groupBy(*market_keys).agg(
        *aliased_columns(
            bank_count="count(*)",
            deposit_total="sum(dep)",
            squares="sum(DOUBLE(dep) * dep)",
        )
    )
    top_banks = top_n_per_group(deposits, market_keys, "dep DESC", 3)
    top_three_totals = top_banks.groupBy(*market_keys).agg(
        *aliased_columns(top_three="sum(dep)")
    )
    return totals.join(top_three_totals, market_keys).selectExpr(
        *market_keys,
        "bank_count",
        "deposit_total",
        "squares / deposit_total / deposit_total * 10000 AS hhi",
        "top_three / deposit_total * 100 AS top3_share",
    )


def margin_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the quarter-over-quarter change in the industry's asset-weighted margin.

    Four effects, in percentage points, sum to `margin_change`. For banks with a margin in both
    quarters, `yield_effect` is the increase in asset yield and `cost_effect` is the decrease in
    interest cost, both weighted by prior-quarter assets. `mix_effect` captures changes in their
    asset weights, and `turnover_effect` captures banks with a margin in only one of the quarters.
    """
    filings = get_current_filings(
        read_table(spark, data_dir, "financials"),
        "quarter_no",
        "asset",
        "nim",
        "asset_yield",
    )
    prior_metrics = BANK_SERIES.earlier("struct(asset, nim, asset_yield)")

    def weighted_avg_expr(value: str, weight: str) -> str:
        return f"sum(({value}) * {weight}) / sum(DOUBLE({weight}))"

    quarterly_margins = (
        filings.where("nim IS NOT NULL")
        .selectExpr("*", f"{prior_metrics} AS before")
        .groupBy("report_date", "quarter_no")
        .agg(
            *aliased_columns(
                margin=weighted_avg_expr("nim", "asset"),
                stayers_before=weighted_avg_expr("before.nim", "before.asset"),
                stayers_repriced=weighted_avg_expr("nim", "before.asset"),
                stayers_now=weighted_avg_expr("nim", "IF(before IS NULL, NULL, asset)"),
                yield_effect=weighted_avg_expr(
                    "asset_yield - before.asset_yield", "before.asset"
                ),
            )
        )
    )
    # The unpartitioned window is safe because there is only one row per quarter.
    margin_change = "margin - lag(margin) OVER (ORDER BY quarter_no)"
    return (
        quarterly_margins.selectExpr("*", f"{margin_change} AS margin_change")
        .where("stayers_now IS NOT NULL")
        .selectExpr(
            "report_date",
            "margin",
            "margin_change",
            "yield_effect",
            "stayers_repriced - stayers_before - yield_effect AS cost_effect",
            "stayers_now - stayers_repriced AS mix_effect",
            "margin_change - (stayers_now - stayers_before) AS turnover_effect",
        )
    )
