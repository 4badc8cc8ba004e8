"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from filinglake.functions.expressions import quote_columns, aliased_columns, quoted


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `order_by`. Null keys form their own group.

    Uses an aggregation instead of a window, so each task shuffles one row per key regardless of
    the number of duplicates. Ties on `order_by` are broken by the remaining columns, so the
    result is independent of input order. Select only the columns you need first: all are
    shuffled, and map and variant columns are unsupported because they are not orderable.
    """
    return _keep_extreme("max", df, keys, order_by)


def keep_earliest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key, ordered by `order_by`. See `keep_latest` for details."""
    return _keep_extreme("min", df, keys, order_by)


def _keep_extreme(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    columns = df.columns
    struct_cols = [
        *order_by,
        *(name for name in columns if name not in (*keys, *order_by)),
    ]
    deduped_df = df.groupBy(*keys).agg(
        *aliased_columns(_winner=f"{agg_func}(struct({quote_columns(struct_cols)}))")
    )
    return deduped_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_winner.{quoted(name)}"
            for name in columns
        )
    )
