"""Near-duplicate vector detection using a pivot-permutation index (Tellez et al., 2011).

A vector's signature is the ordered list of its nearest reference points (pivots). The vector is
added to the posting lists of the first few. Candidate pairs must share two of those pivots, so each
posting list is bucketed by the second pivot and only vectors in the same bucket are compared.
Shared pivots are counted from the signatures alone; full vectors are joined in only for postings
that have a candidate.

Pivots are seeded random directions. No fitting is needed, and the probability of finding a pair
depends only on its angle. Pivots sampled from the data would concentrate in a large cluster of
near-duplicates and split its members across buckets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.llm.arrays import (
    from_list_array,
    segment_ids,
    concat_ranges,
    run_offsets,
    batch_slices,
    to_list_array,
)
from filinglake.llm.components import UnionFind, find_component_roots
from filinglake.llm.skew import (
    assign_tiles,
    salted_left_join,
    map_tiles,
    partner_ranges,
    with_group_aggregates,
)
from filinglake.llm.tasks import apply_arrow_udf, shuffles_released
from filinglake.workspace import materialize, release

# Number of elements in a task's largest working matrix.
MATRIX_CELLS = 1 << 21
# Pivot ids must fit in a signed 16-bit integer.
MAX_PIVOTS = 1 << 15
# Buckets with more postings than this are compared in tiles.
MAX_UNSPLIT_SECTION_ROWS = 32
# Tiles with more rows than this are compared block by block using matrix multiplication.
SMALL_TILE_ROWS = 64
BLOCK_ROWS, BLOCK_PARTNERS = 128, 1_024

_IS_VALID_VECTOR = """coalesce(
    array_max(vector) < DOUBLE('inf') AND array_min(vector) > DOUBLE('-inf')
    AND (array_max(vector) > 0 OR array_min(vector) < 0)
    AND NOT exists(vector, component -> component IS NULL), false)"""
_DIGEST = "named_struct('high', xxhash64(vector), 'low', xxhash64(1, vector))"


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. The defaults suit cosine similarities of 0.95 and above.

    Out of `pivots` reference points, the nearest `described` form a vector's signature, and the
    vector is indexed under the nearest `posted`. Candidate pairs share at least two indexed pivots
    and `min_shared` signature pivots.
    """

    pivots: int
    described: int = 16
    posted: int = 6
    min_shared: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 2 <= self.posted <= self.described <= self.pivots <= MAX_PIVOTS:
            raise ValueError(f"need 2 <= posted <= described <= pivots <= {MAX_PIVOTS}")

    @classmethod
    def for_rows(cls, n_rows: int) -> "PivotIndex":
        """Size an index to have more buckets than postings, subject to `MAX_PIVOTS`."""
        return cls(min(max(8 * math.isqrt(n_rows), 256), MAX_PIVOTS))


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, index: PivotIndex | None = None
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Input rows have `vec_id` and `embedding`; other columns are ignored. Candidates are linked if
    their double-precision cosine similarity is at least `threshold`. `n_links` counts directly
    linked rows, `component_id` is the smallest id in the connected component, and `kept` is true if
    that is the row's own id. Identical vectors are indexed once, and candidate pairs are never
    shuffled.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked; nor
    are vectors of different dimensions. Ids are only labels: repeated rows count as duplicates of
    each other, and `component_id` is null only if every id in the component is null.
    """
    rows = vectors.selectExpr("vec_id", "embedding AS vector")
    index = index or PivotIndex.for_rows(rows.count())
    with shuffles_released(vectors.sparkSession):
        linked = _find_linked_vectors(rows.where(_IS_VALID_VECTOR), threshold, index)
    digests = rows.selectExpr(
        "vec_id", f"{_DIGEST} AS digest", f"{_IS_VALID_VECTOR} AS usable"
    )
    joined = salted_left_join(digests, linked, "digest", "vec_id")
    joined = materialize(
        joined.selectExpr("vec_id", "IF(usable, root, NULL) AS root", "n_links")
    )
    grouped = with_group_aggregates(
        joined, "root", "vec_id", component_id="min(vec_id)"
    ).drop("root")
    singletons = joined.where("root IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return grouped.unionByName(singletons).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def _find_linked_vectors(
    rows: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return `digest`, `root` and `n_links` for distinct vectors with a near or exact duplicate."""
    nearest = apply_arrow_udf(
        partial(nearest_pivots, index=index), "array<smallint>", F.col("vector")
    )
    vector_counts = rows.groupBy("vector").agg(F.count("*").alias("copies"))
    nodes = vector_counts.selectExpr(
        "*", f"{_DIGEST} AS digest", "monotonically_increasing_id() AS node"
    )
    distinct = materialize(
        nodes.withColumns({"pivots": nearest, "width": F.size("vector")})
    )

    tiles = assign_tiles(_build_postings(distinct, index), MAX_UNSPLIT_SECTION_ROWS)
    tiles = tiles.join(distinct.select("node", "pivots"), "node")
    candidates = map_tiles(
        tiles, partial(_retrieve_candidates, index=index), tiles.schema.toDDL()
    )
    verified = materialize(
        map_tiles(
            candidates.join(distinct.select("node", "vector", "copies"), "node"),
            partial(_verify_candidates, index=index, threshold=threshold),
            "node long, root long, partners long",
        )
    )
    roots = find_component_roots(verified)
    link_counts = verified.groupBy("node").agg(F.sum("partners").alias("partners"))
    joined = distinct.join(link_counts, "node", "left").join(roots, "node", "left")
    linked = joined.selectExpr(
        "digest",
        "coalesce(root, node) AS root",
        "coalesce(partners, 0) + copies - 1 AS n_links",
    )
    linked = materialize(linked.where("n_links > 0"))
    release(distinct, verified, roots)
    return linked


def _build_postings(distinct: DataFrame, index: PivotIndex) -> DataFrame:
    """Return a row per vector and `bucket`, which packs the dimension and a sorted pivot pair."""
    buckets_sql = ", ".join(
        f"shiftleft(BIGINT(width), 32) + shiftleft(INT(head[{low}]), 16) + head[{high}]"
        for low, high in combinations(range(index.posted), 2)
    )
    top_pivots = distinct.withColumn(
        "head", F.sort_array(F.slice("pivots", 1, index.posted))
    )
    return top_pivots.selectExpr("node", f"explode(array({buckets_sql})) AS bucket")


@lru_cache(maxsize=2)
def _pivot_directions(count: int, width: int, seed: int) -> np.ndarray:
    directions = np.random.default_rng(seed).standard_normal((width, count), np.float32)
    return directions / np.linalg.norm(directions, axis=0)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    matrix = from_list_array(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def nearest_pivots(vectors: pa.Array, index: PivotIndex) -> pa.Array:
    """Return the ids of each vector's nearest pivots, nearest first."""
    widths = np.diff(from_list_array(vectors)[1])
    nearest = np.empty((len(vectors), index.described), np.int16)
    for width in np.unique(widths).tolist():
        directions = _pivot_directions(index.pivots, width, index.seed)
        indices = np.flatnonzero(widths == width)
        for rows in np.array_split(
            indices, math.ceil(len(indices) * index.pivots / MATRIX_CELLS)
        ):
            distance = (
                -_to_scaled_matrix(vectors.take(rows)).astype(np.float32) @ directions
            )
            top_k = np.argpartition(distance, index.described - 1)[:, : index.described]
            order = np.argsort(np.take_along_axis(distance, top_k, 1))
            nearest[rows] = np.take_along_axis(top_k, order, 1)
    return to_list_array(nearest.ravel(), np.arange(len(vectors) + 1) * index.described)


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, index: PivotIndex, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that share at least `index.min_shared` pivots.

    A pair may occur in several buckets. It is emitted only from the bucket of its two lowest shared
    indexed pivots, so links can be counted locally without double counting.
    """
    pivots = from_list_array(tiles["pivots"])[0].reshape(len(tiles), -1)
    bucket = tiles["bucket"].to_numpy()[:, None]
    head = pivots[:, : index.posted]
    lower_pivots = np.where(
        (head < (bucket & 0xFFFF)) & (head != (bucket >> 16 & 0xFFFF)), head, -1
    )
    lower_pivots = np.sort(lower_pivots)[:, 2:]
    starts, stops = partner_ranges(tiles)
    offsets = run_offsets(stops)
    is_large = np.diff(offsets) > SMALL_TILE_ROWS

    n_pairs = np.where(np.repeat(is_large, np.diff(offsets)), 0, stops - starts)
    for batch in batch_slices(n_pairs, batch_size):
        left = batch.start + segment_ids(n_pairs[batch])
        right = concat_ranges(starts[batch], n_pairs[batch])
        is_canonical = _shared(lower_pivots[left], lower_pivots[right]) == 0
        left = left[is_canonical]
        right = right[is_canonical]
        is_candidate = _shared(pivots[left], pivots[right]) >= index.min_shared
        yield left[is_candidate], right[is_candidate]

    for rows, partners in _iter_blocks(
        offsets[:-1][is_large], offsets[1:][is_large], starts
    ):
        is_canonical = starts[rows, None] <= np.arange(partners.start, partners.stop)
        is_canonical &= (
            _count_shared_pivots_in_block(lower_pivots[rows], lower_pivots[partners])
            == 0
        )
        if is_canonical.any():
            is_candidate = (
                _count_shared_pivots_in_block(pivots[rows], pivots[partners])
                >= index.min_shared
            )
            left, right = np.nonzero(is_canonical & is_candidate)
            yield rows.start + left, partners.start + right


def _iter_blocks(
    starts: np.ndarray, stops: np.ndarray, first_partner: np.ndarray
) -> Iterator[tuple[slice, slice]]:
    """Yield (row slice, partner slice) blocks that cover all pairs in the given tiles."""
    for start, stop in zip(starts.tolist(), stops.tolist()):
        for row in range(start, stop, BLOCK_ROWS):
            rows = slice(row, min(row + BLOCK_ROWS, stop))
            for partner in range(first_partner[row], stop, BLOCK_PARTNERS):
                yield rows, slice(partner, min(partner + BLOCK_PARTNERS, stop))


def _shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by corresponding rows of two matrices, ignoring negative entries."""
    right_columns = np.ascontiguousarray(right.T)
    counts = np.zeros(len(left), np.int16)
    for pivot in np.ascontiguousarray(left.T):
        counts += (right_columns == pivot).any(axis=0) & (pivot >= 0)
    return counts


def _count_shared_pivots_in_block(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count shared pivots for all (left, right) row pairs by multiplying multi-hot matrices."""
    pivot_ids = np.unique(left[left >= 0])
    # Negative entries and pivots absent from `left` map to an extra last column, which is dropped.
    pivot_to_column = np.full(MAX_PIVOTS + 1, len(pivot_ids), np.int32)
    pivot_to_column[pivot_ids] = np.arange(len(pivot_ids))

    def to_multi_hot(pivots: np.ndarray) -> np.ndarray:
        encoded = np.zeros((len(pivots), len(pivot_ids) + 1), np.float32)
        np.put_along_axis(encoded, pivot_to_column[pivots], 1, axis=1)
        return encoded[:, :-1]

    return to_multi_hot(left) @ to_multi_hot(right).T


def _dot_products(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute dot products of row pairs, without copying rows if the pairs fit in one block."""
    if len(left) and np.ptp(left) < BLOCK_ROWS and np.ptp(right) < BLOCK_PARTNERS:
        block = (
            matrix[left.min() : left.max() + 1]
            @ matrix[right.min() : right.max() + 1].T
        )
        return block[left - left.min(), right - right.min()]
    return np.einsum("ij,ij->i", matrix[left], matrix[right])


def _retrieve_candidates(
    tiles: pa.RecordBatch, index: PivotIndex
) -> Iterator[pa.RecordBatch]:
    """Yield the postings that have at least one candidate in their tile."""
    has_candidate = np.zeros(len(tiles), bool)
    for left, right in _iter_candidate_pairs(
        tiles, index, MATRIX_CELLS // index.described
    ):
        has_candidate[left] = has_candidate[right] = True
    yield tiles.filter(has_candidate)


def _verify_candidates(
    tiles: pa.RecordBatch, index: PivotIndex, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Check cosine similarity and yield each linked posting's local root and link count."""
    offsets = run_offsets(tiles["bucket"].to_numpy() >> 32)
    for same_width in (tiles[start:stop] for start, stop in zip(offsets, offsets[1:])):
        matrix = _to_scaled_matrix(same_width["vector"])
        norms = np.linalg.norm(matrix, axis=1)
        nodes = same_width["node"].to_numpy()
        copies = same_width["copies"].to_numpy()
        union_find = UnionFind(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        batch_size = MATRIX_CELLS // max(matrix.shape[1], index.described)
        for left, right in _iter_candidate_pairs(same_width, index, batch_size):
            matched = (
                _dot_products(matrix, left, right) / (norms[left] * norms[right])
                >= threshold
            )
            left, right = left[matched], right[matched]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_find.join(left, right)
        columns = {
            "node": nodes,
            "root": nodes[union_find.roots],
            "partners": link_counts,
        }
        yield pa.record_batch(columns).filter(link_counts > 0)
