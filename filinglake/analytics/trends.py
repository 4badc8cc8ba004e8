"""Per-bank financial ratios and quarterly trends."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.functions.banking import funding_cost, net_interest_income
from filinglake.functions.expressions import aliased_exprs, aliased_columns
from filinglake.functions.numbers import percent_change
from filinglake.functions.registry import register_sql_functions
from filinglake.plans.panel import (
    BANK_SERIES,
    get_current_filings,
    get_latest_filings,
    ytd_to_quarterly,
)
from filinglake.plans.silver import FILING_KEY
from filinglake.sources.tables import read_table

# Lag in quarters for each comparison period.
HORIZONS = {"qoq": 1, "yoy": 4}


def balance_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liquidity and cost ratios for each filing; undefined ratios are null.

    Uses the SQL function `safe_divide`, which remains registered in the session.
    """
    register_sql_functions(spark, "safe_divide")
    bronze = read_table(spark, data_dir, "financials")
    return get_latest_filings(
        bronze, "asset", "dep", "lnlsnet", "intinc", "eintexp"
    ).selectExpr(
        *FILING_KEY,
        *aliased_exprs(
            loans_to_deposits="safe_divide(lnlsnet, dep)",
            deposits_to_assets="safe_divide(dep, asset)",
            interest_cost_share="safe_divide(eintexp, intinc)",
            funding_cost=funding_cost("eintexp", "dep", "report_date"),
        ),
    )


def quarterly_and_trailing_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert year-to-date income to quarterly and trailing four-quarter amounts.

    Reported income resets each January, so the raw values cannot be compared or summed directly.
    An amount is null if any quarter it depends on is missing.
    """

    def trailing_year_sum_expr(column: str) -> str:
        non_null_count, total = (
            BANK_SERIES.trailing(f"{agg}({column})", 4) for agg in ("count", "sum")
        )
        return f"IF({non_null_count} = 4, {total}, NULL)"

    bronze = read_table(spark, data_dir, "financials")
    quarterly_income = get_current_filings(
        bronze, "quarter_no", "netinc", "intinc", "eintexp"
    ).selectExpr(
        "*",
        *aliased_exprs(
            quarter_net_income=ytd_to_quarterly("netinc"),
            quarter_net_interest=ytd_to_quarterly(
                net_interest_income("intinc", "eintexp")
            ),
        ),
    )
    return quarterly_income.selectExpr(
        *FILING_KEY,
        "quarter_net_income",
        "quarter_net_interest",
        *aliased_exprs(
            trailing_net_income=trailing_year_sum_expr("quarter_net_income"),
            trailing_net_interest=trailing_year_sum_expr("quarter_net_interest"),
        ),
    )


def calendar_period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year changes using exact calendar offsets.

    The gold layer compares with the prior filing regardless of gaps; here a missing quarter yields
    null. Asset changes are in percent, and margin and ROA changes are in percentage points.
    """
    bronze = read_table(spark, data_dir, "financials")
    asset_growth_exprs = {
        f"assets_{horizon}_chg": percent_change(
            "asset", BANK_SERIES.earlier("asset", lag)
        )
        for horizon, lag in HORIZONS.items()
    }
    ratio_change_exprs = {
        f"{ratio}_{horizon}_chg": f"{ratio} - {BANK_SERIES.earlier(ratio, lag)}"
        for ratio in ("nim", "roa")
        for horizon, lag in HORIZONS.items()
    }
    filings = get_current_filings(bronze, "quarter_no", "asset", "nim", "roa")
    return filings.selectExpr(
        *FILING_KEY, *aliased_exprs(**asset_growth_exprs, **ratio_change_exprs)
    )


def credit_deterioration_streaks(
    spark: SparkSession, data_dir: str, min_rises: int = 3
) -> DataFrame:
    """Find streaks of consecutive quarterly increases in each bank's non-performing ratio.

    A sustained increase is an early warning even when the ratio is still low. A missing quarter, a
    null or an unchanged ratio also ends a streak. Streaks shorter than `min_rises` are excluded.
    """
    filings = get_current_filings(
        read_table(spark, data_dir, "financials"), "quarter_no", "nperfv"
    )
    increases = filings.selectExpr(
        "*", f"{BANK_SERIES.earlier('nperfv')} AS previous"
    ).where("nperfv > previous")
    # Gaps and islands: quarter_no - row_number() is constant within a streak.
    streaks = increases.selectExpr(
        "*", f"quarter_no - {BANK_SERIES.over('row_number()')} AS streak"
    )
    return (
        streaks.groupBy("cert", "streak")
        .agg(
            *aliased_columns(
                first_rise="min(report_date)",
                last_rise="max(report_date)",
                rises="INT(count(*))",
                npl_before="min(previous)",
                npl_after="max(nperfv)",
            )
        )
        .where(f"rises >= {min_rises}")
        .drop("streak")
    )
