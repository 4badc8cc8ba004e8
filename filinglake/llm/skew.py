"""Skew-resistant joins and pairwise comparisons that distribute hot keys across tasks."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.expressions import aliased_columns
from filinglake.llm.arrays import run_offsets
from filinglake.llm.tasks import map_groups

# Maximum number of salts per join key: one for each bit of the used-salts bitmask.
NUM_SALTS = 64
TILE_KEY = ["bucket", "low_slice", "high_slice"]
# Upper bound on the target slice size, regardless of bucket size.
MAX_SLICE_ROWS = 16_384

_USED_SALTS_MASK = "bit_or(shiftleft(1L, _salt))"


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, having: str = "true", **aggregates: str
) -> DataFrame:
    """Add per-key aggregate columns, dropping null keys and groups that do not satisfy `having`.

    A window function would send all rows for a key to one task. Instead, rows are partially
    aggregated before the shuffle, and the results are joined back using a salt derived from the
    expressions in `salt_by`.
    """
    salted_df = _with_salt(rows, salt_by)
    agg_df = (
        salted_df.groupBy(key)
        .agg(*aliased_columns(**aggregates, _salts=_USED_SALTS_MASK))
        .where(having)
    )
    return salted_df.join(_replicate_per_salt(agg_df), [key, "_salt"]).drop("_salt")


def salted_left_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Perform a salted left join to `lookup_df`, which must be unique on the join key."""
    salted_df = _with_salt(rows, salt_by)
    matched_df = (
        salted_df.groupBy(key)
        .agg(*aliased_columns(_salts=_USED_SALTS_MASK))
        .join(lookup_df, key)
    )
    return salted_df.join(_replicate_per_salt(matched_df), [key, "_salt"], "left").drop(
        "_salt"
    )


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn(
        "_salt", F.expr(f"CAST(xxhash64({salt_by}) & {NUM_SALTS - 1} AS INT)")
    )


def _replicate_per_salt(df: DataFrame) -> DataFrame:
    """Replicate each row only for the salts its key uses, avoiding extra copies for rare keys."""
    replicated_df = df.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {NUM_SALTS - 1}))")
    )
    return replicated_df.where("getbit(_salts, _salt) = 1").drop("_salts")


def assign_tiles(postings: DataFrame, whole_rows: int) -> DataFrame:
    """Assign rows to tiles so that each pair of rows in a bucket is compared in exactly one tile.

    `postings` must have `bucket` and `node` columns. A bucket of up to `whole_rows` rows forms a
    single tile. Larger buckets are hash-partitioned into slices, with one tile per pair of slices.
    Slice count and slice size both grow with the square root of the bucket size, which balances
    row replication against task duration. Single-row buckets are dropped.
    """
    num_slices_expr = (
        f"ceil(greatest(sqrt(count(*) / {whole_rows}), count(*) / {MAX_SLICE_ROWS}))"
    )
    sized_df = with_group_aggregates(
        postings,
        "bucket",
        "node",
        "_size > 1",
        _size="count(*)",
        _slices=f"CAST({num_slices_expr} AS INT)",
    )
    replicated_df = sized_df.selectExpr(
        *postings.columns,
        "pmod(hash(node), _slices) AS slice",
        "explode(sequence(0, _slices - 1)) AS _other",
    )
    return replicated_df.selectExpr(
        *postings.columns,
        "slice",
        "least(slice, _other) AS low_slice",
        "greatest(slice, _other) AS high_slice",
    )


def map_tiles(
    tiles: DataFrame,
    compare: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `compare` to batches of complete tiles, sorted as `partner_ranges` expects."""
    return map_groups(tiles, TILE_KEY, compare, schema, then_by=["slice"])


def partner_ranges(tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the [start, stop) range of subsequent rows to compare it with."""
    bucket, low, high, row_slice = (
        tiles[name].to_numpy() for name in [*TILE_KEY, "slice"]
    )
    tile_offsets = run_offsets(bucket, low, high)
    slice_offsets = run_offsets(bucket, low, high, row_slice)
    slice_ends = np.repeat(slice_offsets[1:], np.diff(slice_offsets))
    starts = np.where(low == high, np.arange(len(tiles)) + 1, slice_ends)
    return starts, np.repeat(tile_offsets[1:], np.diff(tile_offsets))
