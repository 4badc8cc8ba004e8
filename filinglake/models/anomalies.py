"""Detect filings that pass validation but are statistically anomalous."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.functions.expressions import aliased_exprs, aliased_columns
from filinglake.operators.ranks import with_percent_rank
from filinglake.plans.panel import BANK_SERIES, get_current_filings
from filinglake.plans.silver import FILING_KEY
from filinglake.sinks.tables import ensure_database, write_table
from filinglake.sources.tables import read_table
from filinglake.workspace import materialize

# Monitored metrics. Those that vary multiplicatively are compared on a log scale.
SIGNALS = {
    "assets": "log(asset)",
    "loan_share": "loan_share",
    "deposit_share": "deposit_share",
    "nim": "nim",
    "funding_cost": "funding_cost",
    "roa": "roa",
    "npl_ratio": "log1p(nperfv)",
    "capital_ratio": "rbc1rwaj",
}

# Baselines cover five size groups and four calendar quarters: twenty rows, which are broadcast.
COHORT_KEYS = ("peer_group_sort", "season")

# Baselines are approximate quantiles with a relative rank error of 1 / BASELINE_ACCURACY.
BASELINE_ACCURACY = 200


def filing_anomaly_scores(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Compute anomaly scores and ranks for the filings that meet all data quality expectations.

    A signal's deviation is its distance from the closest value in the same bank's two previous and
    two following filings, so a spike scores high and a level shift, such as a merger, does not.
    Peer group baselines are computed from all filings and stored in `anomaly_norms`. A bank with no
    other filing is compared with its peers' levels instead.

    Each deviation is scaled so that the 90th percentile is 1. `anomaly_score` is the root mean
    square of the scaled deviations, `main_signal` is the signal with the largest one, and
    `anomaly_rank` is the score's percent rank, from 0 to 1, within the report date.
    """
    deviations = materialize(
        _compute_deviations(read_table(spark, data_dir, "financials"))
    )
    baseline_aggs = {
        f"usual_{signal}": f"""struct(
            percentile_approx({signal}_surprise, 0.9D, {BASELINE_ACCURACY}) AS surprise,
            percentile_approx({signal}, array(0.05D, 0.5D, 0.95D), {BASELINE_ACCURACY}) AS level)"""
        for signal in SIGNALS
    }
    baselines = write_table(
        deviations.groupBy(*COHORT_KEYS).agg(*aliased_columns(**baseline_aggs)),
        f"{ensure_database(spark, database)}.anomaly_norms",
    )
    sum_of_squares = " + ".join(
        f"coalesce({signal} * {signal}, 0)" for signal in SIGNALS
    )
    non_null_count = " + ".join(f"INT({signal} IS NOT NULL)" for signal in SIGNALS)
    signal_structs = ", ".join(
        f"struct({signal} AS size, '{signal}' AS name)" for signal in SIGNALS
    )
    scores = materialize(
        deviations.join(F.broadcast(baselines), list(COHORT_KEYS))
        .selectExpr(
            *FILING_KEY,
            "peer_group_sort",
            *aliased_exprs(**{s: _scaled_deviation(s) for s in SIGNALS}),
        )
        .selectExpr(
            *FILING_KEY,
            "peer_group_sort",
            f"sqrt(({sum_of_squares}) / ({non_null_count})) AS anomaly_score",
            f"greatest({signal_structs}).name AS main_signal",
        )
    )
    ranked = with_percent_rank(
        scores, ["report_date"], "anomaly_score", "cert", "anomaly_rank"
    )
    return ranked.drop("group_rows")


def _compute_deviations(bronze: DataFrame) -> DataFrame:
    """Return the valid filings with each signal and its deviation, `<signal>_surprise`."""
    metric_cols = (
        "asset",
        "loan_share",
        "deposit_share",
        "nim",
        "funding_cost",
        "roa",
        "nperfv",
    )
    filings = (
        get_current_filings(
            bronze, "quarter_no", "peer_group_sort", "rbc1rwaj", *metric_cols
        )
        .where("asset > 0 AND rbc1rwaj IS NOT NULL")
        .selectExpr("*", f"struct({', '.join(aliased_exprs(**SIGNALS))}) AS own")
    )
    neighbours = {
        f"{window_fn}_{offset}": BANK_SERIES.over(f"{window_fn}(own, {offset})")
        for window_fn in ("lag", "lead")
        for offset in (1, 2)
    }
    deviation_exprs = {
        f"{s}_surprise": f"least({', '.join(f'abs(own.{s} - {n}.{s})' for n in neighbours)})"
        for s in SIGNALS
    }
    return filings.selectExpr("*", *aliased_exprs(**neighbours)).selectExpr(
        *FILING_KEY,
        "peer_group_sort",
        "quarter(report_date) AS season",
        "own.*",
        *aliased_exprs(**deviation_exprs),
    )


def _scaled_deviation(signal: str) -> str:
    """Build SQL scaling a deviation by its baseline, floored to handle zero-variance cohorts."""
    quantiles = f"usual_{signal}.level"
    temporal_deviation = f"{signal}_surprise / greatest(usual_{signal}.surprise, 1e-3)"
    peer_deviation = f"abs({signal} - {quantiles}[1]) / greatest(({quantiles}[2] - {quantiles}[0]) / 2, 1e-3)"
    return f"coalesce({temporal_deviation}, {peer_deviation})"
