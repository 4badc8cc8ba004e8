"""Exact ranks and quantiles for groups that are too large for a single task.

Spark's `percent_rank` and `percentile` shuffle an entire group to one task. These operators use
a quantile sketch only to choose bucket boundaries, so their results are still exact. They scan
the input more than once, so it should be materialized or end in a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.expressions import quote_columns, literal, aliased_columns
from filinglake.workspace import materialize

# The sketch's rank error is at most the group size divided by this value.
SKETCH_ACCURACY = 2_000


def _approx_quantiles_sql(value: str, probabilities: Sequence[float]) -> str:
    probabilities_sql = ", ".join(literal(min(max(p, 0.0), 1.0)) for p in probabilities)
    return f"percentile_approx({value}, array({probabilities_sql}), {SKETCH_ACCURACY})"


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    sums: Mapping[str, str] | None = None,
    bounded_groups: bool = False,
) -> DataFrame:
    """Return one row per group, with a column for each named, linearly interpolated quantile.

    Null values are ignored, and group columns must be non-null. The first pass brackets each
    quantile with lower and upper bounds. The second counts rows per distinct value inside each
    bracket (about 0.2% of the group) and reduces each gap between brackets to its count, min and
    max. It also sums the expressions in `sums` into additional columns.

    Set `bounded_groups` if the number of groups is known to be small. The brackets are then
    broadcast directly instead of being materialized to determine their size.
    """
    sums = sums or {}
    values_df = df.selectExpr("*", f"DOUBLE({value}) AS _value").where(
        "_value IS NOT NULL"
    )
    error_margin = 2 / SKETCH_ACCURACY
    bounds = [
        p + offset
        for p in probabilities.values()
        for offset in (-error_margin, error_margin)
    ]
    brackets = values_df.groupBy(*group_cols).agg(
        *aliased_columns(_edges=_approx_quantiles_sql("_value", bounds))
    )
    brackets = F.broadcast(brackets) if bounded_groups else materialize(brackets)
    lower_indices = range(0, len(bounds), 2)
    in_bracket = " OR ".join(
        f"_value BETWEEN _edges[{i}] AND _edges[{i + 1}]" for i in lower_indices
    )
    segment_id = " + ".join(
        f"CAST(_value > _edges[{i + 1}] AS INT)" for i in lower_indices
    )
    histogram = (
        values_df.join(brackets, list(group_cols))
        .groupBy(
            *group_cols,
            *aliased_columns(
                _stretch=segment_id, _exact=f"IF({in_bracket}, _value, NULL)"
            ),
        )
        .agg(
            *aliased_columns(_rows="count(*)", _low="min(_value)", _high="max(_value)"),
            *aliased_columns(**{name: f"sum({expr})" for name, expr in sums.items()}),
        )
        .selectExpr(
            "*",
            f"sum(_rows) OVER (PARTITION BY {quote_columns(group_cols)} ORDER BY _low) - _rows AS _first",
            f"sum(_rows) OVER (PARTITION BY {quote_columns(group_cols)}) AS _total",
        )
    )
    quantiles = {
        name: _interpolated_quantile_sql(float(p)) for name, p in probabilities.items()
    }
    return histogram.groupBy(*group_cols).agg(
        *aliased_columns(**quantiles, **{name: f"sum({name})" for name in sums})
    )


def _interpolated_quantile_sql(probability: float) -> str:
    position = f"({literal(probability)} * (_total - 1))"
    lower = _value_at(f"floor{position}")
    upper = _value_at(f"ceil{position}")
    return f"{lower} + ({upper} - {lower}) * max({position} - floor{position})"


def _value_at(position: str) -> str:
    # The target position is either inside its bracket or at the boundary of an adjacent gap.
    return f"""max(CASE
        WHEN {position} < _first OR {position} >= _first + _rows THEN NULL
        WHEN {position} = _first OR _low = _high THEN _low
        WHEN {position} = _first + _rows - 1 THEN _high
        ELSE raise_error('a quantile fell outside of its bracket') END)"""


def with_percent_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    row_key: str,
    rank: str = "rank",
) -> DataFrame:
    """Add each row's percent `rank` (0 to 1) among its group's non-null values, and `group_rows`.

    The rank is the number of strictly smaller values divided by the number of other values. It is
    0 for a group's only value and null for a null value. Group columns must be non-null.

    Each group is split into range buckets of similar size, which are ranked independently and
    offset by the sizes of the preceding buckets. A value frequent enough to fill a bucket is always
    a boundary. Boundary values and nulls need no sorting, so they are salted by `row_key`.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    search_steps = [
        2**power for power in reversed(range(min(num_partitions.bit_length(), 9)))
    ]
    num_buckets = sum(search_steps) + 1
    # Sketches are nondeterministic, so materialize to give both passes the same boundaries.
    boundaries = materialize(
        df.groupBy(*group_cols).agg(
            *aliased_columns(
                _cuts=_approx_quantiles_sql(
                    value, [i / num_buckets for i in range(1, num_buckets)]
                )
            )
        )
    )
    binary_search = f"""aggregate(
        array({", ".join(map(str, search_steps))}), 0,
        (passed, step) -> IF(get(_cuts, passed + step - 1) < {value}, passed + step, passed),
        passed -> 2 * passed + IF(get(_cuts, passed) = {value}, 1, 0))"""
    bucketed_df = df.join(boundaries, list(group_cols)).selectExpr(
        *df.columns, f"IF({value} IS NULL, -1, {binary_search}) AS _range"
    )
    group_window = f"PARTITION BY {quote_columns(group_cols)}"
    offsets = materialize(
        bucketed_df.groupBy(*group_cols, "_range")
        .agg(*aliased_columns(_rows="count(*)", _values=f"count({value})"))
        .selectExpr(
            *group_cols,
            "_range",
            f"sum(_values) OVER ({group_window} ORDER BY _range) - _values AS _below",
            f"greatest(sum(_values) OVER ({group_window}) - 1, 1) AS _others",
            f"sum(_rows) OVER ({group_window}) AS group_rows",
        )
    )
    salt = f"IF(_range % 2 = 0, 0, pmod(hash({row_key}), {num_buckets}))"
    rank_in_bucket = (
        f"rank() OVER ({group_window}, _range, {salt} ORDER BY {value}) - 1"
    )
    return bucketed_df.join(offsets, [*group_cols, "_range"]).selectExpr(
        *df.columns,
        "group_rows",
        f"IF({value} IS NULL, NULL, (_below + {rank_in_bucket}) / _others) AS {rank}",
    )
