"""Gold layer: silver rows with margin, asset-size peer group and changes since the prior filing."""

from pyspark.sql import DataFrame

from filinglake.functions import banking
from filinglake.functions.expressions import aliased_exprs, aliased_columns
from filinglake.operators.changes import period_change
from filinglake.operators.quality import FLAG_PREFIX
from filinglake.operators.top import latest_periods


def bank_metrics(
    silver: DataFrame, consecutive_only: bool = False, unknown_size_group: bool = False
) -> DataFrame:
    """Drop any quality flags from the silver rows and append the nine gold metrics.

    By default, changes are measured from the bank's prior filing even across missing quarters,
    and a bank with null assets falls into the largest peer group. `consecutive_only` makes changes
    across gaps null, and `unknown_size_group` assigns banks with null assets to group 0, "Unknown".
    """
    unknown_label, unknown_sort_key = (
        ("Unknown", 0) if unknown_size_group else (None, None)
    )
    interest_columns = ("interest_income", "interest_expense")
    metrics_df = silver.selectExpr(
        *(name for name in silver.columns if not name.startswith(FLAG_PREFIX)),
        *aliased_exprs(
            net_interest_income=banking.net_interest_income(*interest_columns),
            nim=banking.net_interest_margin(
                *interest_columns, "total_assets", "report_date"
            ),
            npl_ratio="nonperforming_assets",
            peer_group=banking.peer_group("total_assets", unknown_label),
            peer_group_sort=banking.peer_group_sort("total_assets", unknown_sort_key),
        ),
    )
    return period_change(
        metrics_df,
        entity="cert",
        period="report_date",
        percent={"assets_qoq_chg": "total_assets"},
        absolute={f"{name}_qoq_chg": name for name in ("nim", "npl_ratio", "roa")},
        consecutive_only=consecutive_only,
    )


def build_gold_metrics(silver: DataFrame) -> DataFrame:
    """Compute `bank_metrics` after shuffling by bank, for callers that read every column."""
    return bank_metrics(silver.repartition("cert"))


def summarize_periods(gold: DataFrame) -> DataFrame:
    """Count banks with a non-null NIM and average their metrics to 4 decimals, per report date."""
    avg_exprs = {
        f"avg_{name}": f"round(avg({name}), 4)" for name in ("nim", "npl_ratio", "roa")
    }
    # A bank has one gold row per date, so a plain count is already a distinct count.
    return (
        gold.where("nim IS NOT NULL")
        .groupBy("report_date")
        .agg(*aliased_columns(bank_count="count(cert)", **avg_exprs))
    )


def summarize_latest_periods(gold: DataFrame, n: int = 5) -> DataFrame:
    """Return the latest `n` rows of `summarize_periods`, newest first."""
    return latest_periods(summarize_periods(gold), "report_date", n)
