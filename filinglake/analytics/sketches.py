"""Approximate aggregations using sketches: fixed-size summaries built per task and then merged."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.functions.dates import quarter_label
from filinglake.functions.expressions import literal, aliased_columns
from filinglake.plans.panel import (
    PEER_GROUP_KEYS,
    get_current_filings,
    get_dated_deliveries,
)
from filinglake.sinks.tables import ensure_database, write_table
from filinglake.sources.tables import read_table

# 2**14 HyperLogLog registers: at most 16 KB per quarter, with a standard error of 0.8%.
HLL_PRECISION = 14

PERCENTILES = (5, 25, 50, 75, 95)

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Number of intermediate merge groups, so no single task merges the sketches of every partition.
MERGE_GROUPS = 256


def approx_bank_counts(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Estimate the number of distinct banks that filed per quarter, per year and overall.

    Writes one sketch per quarter to `bank_count_sketches` and merges them for the longer periods.
    """
    sketches = write_table(
        get_dated_deliveries(read_table(spark, data_dir, "financials"))
        .groupBy(*aliased_columns(quarter_start="trunc(report_date, 'QUARTER')"))
        .agg(
            *aliased_columns(
                row_count="count(*)", banks=f"hll_sketch_agg(cert, {HLL_PRECISION})"
            )
        ),
        f"{ensure_database(spark, database)}.bank_count_sketches",
    )
    periods = (
        f"array({quarter_label('quarter_start')}, STRING(year(quarter_start)), 'all')"
    )
    return (
        sketches.selectExpr("*", f"explode({periods}) AS period")
        .groupBy("period")
        .agg(
            *aliased_columns(
                row_count="sum(row_count)",
                approx_banks="hll_sketch_estimate(hll_union_agg(banks))",
            )
        )
    )


def approx_peer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate net interest margin percentiles by quarter and peer group.

    Each result is an observed margin in the group at approximately the target rank. This takes
    one pass, whereas exact quantiles take two.
    """
    fractions = ", ".join(literal(percentile / 100) for percentile in PERCENTILES)
    group_stats = (
        get_current_filings(
            read_table(spark, data_dir, "financials"), "peer_group_sort", "nim"
        )
        .where("nim IS NOT NULL")
        .groupBy(*PEER_GROUP_KEYS)
        .agg(
            *aliased_columns(
                bank_count="count(*)",
                margins=f"percentile_approx(nim, array({fractions}), {QUANTILE_ACCURACY})",
            )
        )
    )
    return group_stats.selectExpr(
        "*",
        f"explode(map_from_arrays(array{PERCENTILES}, margins)) AS (percentile, approx_nim)",
    ).selectExpr(*PEER_GROUP_KEYS, "percentile", "bank_count", "approx_nim")


def approx_heavy_refilers(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Return all banks with at least `share` of the bronze rows, and none below `share / 2`.

    A frequent-items sketch finds these heavy hitters in one pass, without a count for every bank.
    It is sized for an error below `share / 4`, and the threshold is midway between the two bounds.
    """
    max_items_tracked = int(20 / share)
    partial_sketches = (
        read_table(spark, data_dir, "financials")
        .where("cert IS NOT NULL")
        .selectExpr(
            "cert", f"pmod(spark_partition_id(), {MERGE_GROUPS}) AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                sketch=f"approx_top_k_accumulate(cert, {max_items_tracked})",
            )
        )
    )
    # Group by a constant key: unlike a global aggregate, this returns no rows for empty input.
    merged_sketch = partial_sketches.groupBy(
        *aliased_columns(everything="merge_group >= 0")
    ).agg(
        *aliased_columns(
            total_rows="sum(row_count)",
            sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
        )
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {int(2 / share)})"
    return merged_sketch.selectExpr(
        f"inline({top_k_expr}) AS (cert, approx_rows)", "total_rows"
    ).where(f"approx_rows >= {literal(0.75 * share)} * total_rows")
