"""Range partitioning helpers for processing a table in global id order across multiple tasks."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_id_range(
    df: DataFrame, id_column: str, num_ranges: int, tiebreaker: str = "0"
) -> DataFrame:
    """Add `id_range`, from 0 to at most `num_ranges`, non-decreasing in (id, `tiebreaker`) order.

    `tiebreaker` is a SQL expression for a fraction below 1 that lets rows with the same id be split
    across ranges. Null ids sort last. Ranges have roughly equal row counts. Their bounds are
    computed eagerly, so a retried task assigns every row to the same range.
    """
    sort_key = (
        f"coalesce(DOUBLE({id_column}) + {tiebreaker}, {2**64}D * (1 + {tiebreaker}))"
    )
    keyed = df.withColumn("_place", F.expr(sort_key))
    quantiles = keyed.approxQuantile(
        "_place", [n / num_ranges for n in range(num_ranges)], 0.05 / num_ranges
    )
    splits = [-math.inf, *sorted(set(quantiles[1:] or [0.0])), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="_place", outputCol="id_range"
    ).transform(keyed)
    return bucketed.withColumn("id_range", F.col("id_range").cast("int")).drop("_place")


def range_prefix_sums(df: DataFrame, value_column: str) -> DataFrame:
    """For each `id_range`, sum `value_column` over all preceding ranges as `before_range`.

    The result has one row per range regardless of input size, so it is safe to broadcast.
    """
    totals = (
        df.groupBy("id_range")
        .agg(F.sum(value_column).alias("total"))
        .toArrow()
        .sort_by("id_range")
    )
    range_totals = totals["total"].to_numpy()
    prefix_sums = pa.table(
        {
            "id_range": totals["id_range"],
            "before_range": np.cumsum(range_totals) - range_totals,
        }
    )
    return F.broadcast(df.sparkSession.createDataFrame(prefix_sums))
