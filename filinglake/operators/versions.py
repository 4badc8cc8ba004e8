"""Build SCD Type 2 versions with validity intervals from repeated observations of a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from filinglake.functions.expressions import (
    aliased_exprs,
    quote_columns,
    aliased_columns,
)
from filinglake.workspace import materialize, materialize_with_metrics

HOT_KEY_ROWS = 100_000


def build_versions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
    hot_key_rows: int | None = HOT_KEY_ROWS,
) -> DataFrame:
    """Return one row per version: each key's first row and every row where `tracked_cols` change.

    Adds a 1-based `version_no`, `observations` (the version's row count) and `valid_to` (the next
    version's first `order_by` column, or null for the latest version). Comparisons are null-safe.
    Keys must be non-null, and `order_by` must be unique within a key.

    To mitigate skew, keys with more than `hot_key_rows` rows are range-partitioned into slices.
    Pass None if every key is known to have few rows. The result is the same either way.
    """
    if hot_key_rows is None:
        return _build_unsliced_versions(df, keys, order_by, tracked_cols)
    key_counts = df.groupBy(*keys).count()
    hot_keys, metrics = materialize_with_metrics(
        key_counts.where(f"count > {hot_key_rows}"), size="sum(count)"
    )
    if not metrics["size"]:
        return _build_unsliced_versions(df, keys, order_by, tracked_cols)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries are resampled on each evaluation, so materialize to keep slice IDs stable.
    sliced_df = materialize(
        df.join(hot_keys, list(keys), "left_semi")
        .repartitionByRange(num_partitions, *keys, *order_by)
        .selectExpr("*", "spark_partition_id() AS _slice")
    )
    unskewed_df = df.join(hot_keys, list(keys), "left_anti").selectExpr(*df.columns)
    return _build_unsliced_versions(
        unskewed_df, keys, order_by, tracked_cols
    ).unionByName(_build_sliced_versions(sliced_df, keys, order_by, tracked_cols))


def _find_run_starts(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the first row of each run of equal values, with its position and group size."""
    window = (
        f"PARTITION BY {quote_columns(group_cols)} ORDER BY {quote_columns(order_by)}"
    )
    full_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    is_unchanged = " AND ".join(
        f"{col} <=> lag({col}) OVER ({window})" for col in tracked_cols
    )
    window_exprs = aliased_exprs(
        _position=f"row_number() OVER ({window})",
        _size=f"count(*) OVER ({full_window})",
        _same=is_unchanged,
    )
    return df.selectExpr("*", *window_exprs).where("_position = 1 OR NOT _same")


def _build_unsliced_versions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    window = f"(PARTITION BY {quote_columns(keys)} ORDER BY {quote_columns(order_by)})"
    return _find_run_starts(df, keys, order_by, tracked_cols).selectExpr(
        *df.columns,
        *aliased_exprs(
            version_no=f"CAST(row_number() OVER {window} AS BIGINT)",
            valid_to=f"lead({order_by[0]}) OVER {window}",
            observations=f"coalesce(lead(_position) OVER {window}, _size + 1) - _position",
        ),
    )


def _build_sliced_versions(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    group_cols = [*keys, "_slice"]
    run_starts = materialize(
        _find_run_starts(sliced_df, group_cols, order_by, tracked_cols)
    )
    window = f"(PARTITION BY {quote_columns(group_cols)} ORDER BY _position)"
    return (
        run_starts.join(
            _compute_slice_boundaries(run_starts, keys, order_by[0], tracked_cols),
            group_cols,
        )
        .where("_position > 1 OR NOT _continues")
        .selectExpr(
            *(name for name in sliced_df.columns if name != "_slice"),
            *aliased_exprs(
                version_no=f"_versions_before + row_number() OVER {window}",
                valid_to=f"coalesce(lead({order_by[0]}) OVER {window}, _next_time)",
                observations=f"coalesce(lead(_position) OVER {window}, _next_position) - _position",
            ),
        )
    )


def _compute_slice_boundaries(
    run_starts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Compute one summary row per key and slice for merging versions across slice boundaries.

    Each row records whether the slice's first run `_continues` the previous slice, the number of
    earlier versions, and the time and position of the first version to start after the slice.
    That position is relative to the start of the slice.
    """
    state = f"struct({quote_columns(tracked_cols)})"
    run_start_expr = f"struct(_position AS position, {time_col} AS time)"
    summaries = run_starts.groupBy(*keys, "_slice").agg(
        *aliased_columns(
            _rows="max(_size)",
            _runs="count(*)",
            _first_state=f"min_by({state}, _position)",
            _last_state=f"max_by({state}, _position)",
            _first_run=f"min({run_start_expr})",
            _second_run=f"min(IF(_position > 1, {run_start_expr}, NULL))",
        )
    )
    slice_window = f"PARTITION BY {quote_columns(keys)} ORDER BY _slice"
    lookahead_window = (
        f"{slice_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        summaries.selectExpr(
            "*",
            f"_first_state <=> lag(_last_state) OVER ({slice_window}) AS _continues",
            f"sum(_rows) OVER ({slice_window}) - _rows AS _start",
            f"sum(_rows) OVER (PARTITION BY {quote_columns(keys)}) + 1 AS _end",
        )
        .selectExpr(
            "*",
            "IF(_continues, _second_run, _first_run) AS _opens",
            "_runs - CAST(_continues AS INT) AS _versions",
        )
        .selectExpr(
            *keys,
            "_slice",
            "_continues",
            f"sum(_versions) OVER ({slice_window}) - _versions AS _versions_before",
            f"min(_opens.time) OVER ({lookahead_window}) AS _next_time",
            f"coalesce(min(_start + _opens.position) OVER ({lookahead_window}), _end) - _start"
            " AS _next_position",
        )
    )
