"""Peer group comparisons between banks of similar size in the same quarter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.functions.expressions import literal, aliased_columns
from filinglake.operators.ranks import exact_quantiles, with_percent_rank
from filinglake.plans.panel import BANK_SERIES, PEER_GROUP_KEYS, get_current_filings
from filinglake.plans.silver import FILING_KEY
from filinglake.sources.tables import read_table
from filinglake.workspace import materialize

ALL_BANKS = 0

# Maps each rank column to its source metric.
RANK_METRICS = {"nim_rank": "nim", "npl_rank": "nperfv", "roa_rank": "roa"}


def peer_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize margin, credit quality and ROA by quarter and peer group; group 0 is all banks.

    Filings with a null margin are excluded. Margin is reported as an unweighted mean, an
    asset-weighted mean (the group as a whole) and an exact median (the typical bank).
    """
    metric_cols = ("asset", "nim", "nperfv", "roa")
    peer_filings = (
        get_current_filings(
            read_table(spark, data_dir, "financials"), "peer_group_sort", *metric_cols
        )
        .where("nim IS NOT NULL")
        .selectExpr(
            "report_date",
            f"explode(array(peer_group_sort, {ALL_BANKS})) AS peer_group_sort",
            *metric_cols,
        )
    )
    sum_exprs = {"bank_count": "1", "asset_total": "asset", "earnings": "nim * asset"}
    for ratio in ("nim", "nperfv", "roa"):
        sum_exprs |= {
            f"{ratio}_sum": ratio,
            f"{ratio}_count": f"INT({ratio} IS NOT NULL)",
        }
    group_stats = exact_quantiles(
        peer_filings,
        PEER_GROUP_KEYS,
        "nim",
        {"median_nim": 0.5},
        sum_exprs,
        bounded_groups=True,
    )
    return group_stats.selectExpr(
        *PEER_GROUP_KEYS,
        "bank_count",
        "asset_total",
        "nim_sum / nim_count AS avg_nim",
        "earnings / asset_total AS weighted_nim",
        "median_nim",
        "try_divide(nperfv_sum, nperfv_count) AS avg_npl_ratio",
        "try_divide(roa_sum, roa_count) AS avg_roa",
    )


def peer_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's percent rank (0 to 1) among its peers on margin, credit quality and ROA.

    The rank is the fraction of other peers with a lower value. Ties share a rank, and null values
    get a null rank. `peer_count` includes the bank itself and peers with null values.
    """
    bronze = read_table(spark, data_dir, "financials")
    filings = materialize(
        get_current_filings(bronze, "peer_group_sort", *RANK_METRICS.values())
    )
    unpivoted = filings.selectExpr(
        "cert",
        *PEER_GROUP_KEYS,
        f"posexplode(array({', '.join(RANK_METRICS.values())})) AS (figure, value)",
    )
    rank_exprs = {
        name: f"max(IF(figure = {i}, rank, NULL))"
        for i, name in enumerate(RANK_METRICS)
    }
    return (
        with_percent_rank(
            unpivoted, [*PEER_GROUP_KEYS, "figure"], "value", row_key="cert"
        )
        .groupBy(*FILING_KEY, "peer_group_sort")
        .agg(*aliased_columns(peer_count="max(group_rows)", **rank_exprs))
    )


def peer_group_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarter-over-quarter peer group transitions, including banks that stay in their group.

    This shows how much of a change in a group's metrics may be due to membership changes. Shares
    sum to 1 per quarter and `from_group`. Banks with no prior-quarter filing are excluded.
    """
    bronze = read_table(spark, data_dir, "financials")
    transitions = get_current_filings(
        bronze, "quarter_no", "peer_group_sort"
    ).selectExpr(
        "report_date",
        f"{BANK_SERIES.earlier('peer_group_sort')} AS from_group",
        "peer_group_sort AS to_group",
    )
    from_group_total = "sum(bank_count) OVER (PARTITION BY report_date, from_group)"
    return (
        transitions.where("from_group IS NOT NULL")
        .groupBy("report_date", "from_group", "to_group")
        .agg(*aliased_columns(bank_count="count(*)"))
        .selectExpr("*", f"bank_count / {from_group_total} AS share")
    )


def peer_margin_outliers(
    spark: SparkSession, data_dir: str, reach: float = 1.5
) -> DataFrame:
    """Return filings whose margin is more than `reach` IQRs outside their peer group's quartiles.

    Uses Tukey's fences on exact quartiles, which are robust to outliers.
    """
    bronze = read_table(spark, data_dir, "financials")
    margins = get_current_filings(bronze, "peer_group_sort", "nim").where(
        "nim IS NOT NULL"
    )
    quartiles = exact_quantiles(
        margins, PEER_GROUP_KEYS, "nim", {"q1": 0.25, "q3": 0.75}, bounded_groups=True
    )
    fence_offset = f"{literal(float(reach))} * (q3 - q1)"
    outlier_side = f"CASE WHEN nim < q1 - {fence_offset} THEN 'low' WHEN nim > q3 + {fence_offset} THEN 'high' END"
    return (
        margins.join(F.broadcast(quartiles), list(PEER_GROUP_KEYS))
        .selectExpr(
            *FILING_KEY, "peer_group_sort", "nim", "q1", "q3", f"{outlier_side} AS side"
        )
        .where("side IS NOT NULL")
    )
