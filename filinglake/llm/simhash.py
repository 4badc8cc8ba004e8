"""Near-duplicate detection with SimHash (Charikar, 2002) and bit-sliced Hamming distance.

Fingerprints are deduplicated and then indexed in several hash tables. Each table is keyed by a
subset of the bits, so any pair within the radius shares a bucket in at least one table (Manku et
al., 2007). Within a bucket, 64 fingerprints are compared at once. The search is exact at any scale.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.llm.arrays import segment_ids, concat_ranges, batch_slices
from filinglake.llm.components import EDGE_SCHEMA, UnionFind, with_component_roots
from filinglake.llm.documents import DOCUMENT_KEY, select_with_document_key
from filinglake.llm.skew import (
    assign_tiles,
    map_tiles,
    partner_ranges,
    with_group_aggregates,
)
from filinglake.llm.tasks import apply_arrow_udf
from filinglake.llm.words import Words, hash_strings
from filinglake.workspace import materialize_with_metrics

BITS = 64
SEED = 42
# Target number of unrelated fingerprints per bucket, which determines the key length.
BUCKET_ROWS = 1_024
# Number of (fingerprint, 64-row block) comparisons per batch.
COMPARISON_BATCH_SIZE = 1 << 15

_ALL_LANES = np.uint64(2**64 - 1)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a signed long.

    Shingles are ASCII-lowercased word n-grams, weighted by frequency. A bit is set if it is set in
    more than half of the shingle hashes. A text shorter than `shingle_words` is a single shingle.
    Null texts and texts with no words have a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return apply_arrow_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints within Hamming distance `radius` are connected, and `component_id` is the smallest
    id in the connected component. Texts with no words are clustered like any others. Ids need not
    be unique: duplicate rows each get a result, and `component_id` is null only if every id in the
    component is null. Columns other than `doc_id` and `text` are ignored.
    """
    clustered_df = _cluster_documents(docs, shingle_words, radius)
    labelled_df = with_group_aggregates(
        clustered_df, "root", "doc, variant", component_id="min(doc_id)"
    )
    return labelled_df.selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row, unchanged, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row hash.
    """
    clusters = _cluster_documents(docs, shingle_words, radius).groupBy("root")
    canonical_keys = clusters.agg(F.min(F.struct(*DOCUMENT_KEY)).alias("first")).select(
        "first.*"
    )
    row_number_sql = "row_number() OVER (PARTITION BY doc, variant ORDER BY xxhash64(CAST(whole AS STRING)))"
    deduped_df = (
        select_with_document_key(docs, "struct(*) AS whole")
        .withColumn("copy", F.expr(row_number_sql))
        .where("copy = 1")
    )
    return deduped_df.join(canonical_keys, DOCUMENT_KEY, "left_semi").select("whole.*")


def build_table_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return the bitmask that selects each hash table's key.

    If the bits are split into `radius + k` bands, two fingerprints within the radius match in at
    least k bands, so there is one table per combination of k bands. k grows with the input size.
    """
    target_key_bits = math.log2(max(num_fingerprints / BUCKET_ROWS, 1))
    bands_per_key = 1
    while (
        radius + bands_per_key < BITS
        and BITS * bands_per_key / (radius + bands_per_key) < target_key_bits
    ):
        bands_per_key += 1
    num_bands = radius + bands_per_key
    band_masks = [
        sum(1 << bit for bit in range(band, BITS, num_bands))
        for band in range(num_bands)
    ]
    return [sum(key_bands) for key_bands in combinations(band_masks, bands_per_key)]


def _cluster_documents(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each document's key, id, fingerprint (`node`) and its cluster's minimum fingerprint."""
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    texts = select_with_document_key(docs, "doc_id", "text")
    fingerprints, metrics = materialize_with_metrics(
        texts.withColumn("node", simhash(F.col("text"), shingle_words)).drop("text"),
        documents="count(*)",
    )
    masks = np.array(build_table_masks(metrics["documents"], radius), np.uint64).view(
        np.int64
    )
    bucket_keys_sql = ", ".join(
        f"xxhash64({table_idx}, node & {mask}L)" for table_idx, mask in enumerate(masks)
    )
    distinct_nodes = fingerprints.select("node").distinct()
    tiles = assign_tiles(
        distinct_nodes.selectExpr(
            "node", f"explode(array({bucket_keys_sql})) AS bucket"
        ),
        2 * BUCKET_ROWS,
    )
    edges = map_tiles(tiles, partial(_link_tiles, radius=radius), EDGE_SCHEMA)
    return with_component_roots(fingerprints, edges, "doc, variant")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    doc_idx = segment_ids(shingle_counts)
    start = concat_ranges(words.bounds[:-1], shingle_counts)
    stop = np.minimum(start + shingle_words, words.bounds[doc_idx + 1])
    hash_bytes = (
        hash_strings(words.phrases(start, stop), SEED).view(np.uint8).reshape(-1, 8)
    )
    bit_counts = [
        np.bincount(doc_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hash_bytes.T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view(np.int64))


def _link_tiles(tiles: pa.RecordBatch, radius: int) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the matching pairs, limiting dense clusters to one edge per row."""
    nodes = tiles["node"].to_numpy()
    union_find = UnionFind(len(nodes))
    for left, right in find_pairs_within_radius(
        nodes.view(np.uint64), *partner_ranges(tiles), radius
    ):
        union_find.join(left, right)
    yield union_find.links(nodes)


def find_pairs_within_radius(
    fingerprints: np.ndarray, first: np.ndarray, stop: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs (i, j) with `first[i] <= j < stop[i]` and Hamming distance <= `radius`.

    Fingerprints are stored as bit planes: word b of plane p holds bit p of rows 64b to 64b + 63.
    """
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    bit_planes = (
        np.packbits(bits.T.ravel(), bitorder="little").view(np.uint64).reshape(BITS, -1)
    )
    block_counts = np.where(first < stop, (stop + 63) // 64 - first // 64, 0)
    for chunk in batch_slices(block_counts, COMPARISON_BATCH_SIZE):
        row_idx = chunk.start + segment_ids(block_counts[chunk])
        block_idx = concat_ranges(first[chunk] // 64, block_counts[chunk])
        skip_low = np.maximum(first[row_idx] - 64 * block_idx, 0).astype(np.uint64)
        skip_high = np.maximum(64 * block_idx + 64 - stop[row_idx], 0).astype(np.uint64)
        candidate_masks = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        matched_idx, match_masks = _count_differences(
            bit_planes, fingerprints[row_idx], block_idx, candidate_masks, radius
        )
        mask_idx, lane = np.nonzero(_unpack_bits(match_masks))
        yield row_idx[matched_idx[mask_idx]], 64 * block_idx[
            matched_idx[mask_idx]
        ] + lane


def _count_differences(
    bit_planes: np.ndarray,
    queries: np.ndarray,
    block_idx: np.ndarray,
    near: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of comparisons with a match, and their `near` lanes within the radius.

    A block's 64 distance counters are also bit-sliced, with one word per counter bit. They are
    initialized with a bias so that they overflow when the distance exceeds the radius.
    """
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counter_bits = [
        np.full_like(near, _ALL_LANES * (bias >> bit & 1))
        for bit in range(counter_width)
    ]
    comparison_idx = np.arange(len(near))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            bit_planes[p][block_idx] ^ -(queries >> p & 1) for p in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | counter_bits[0] & partial_sum
        counter_bits[0] ^= partial_sum
        for bit in range(1, counter_width):
            counter_bits[bit], carry = (
                counter_bits[bit] ^ carry,
                counter_bits[bit] & carry,
            )
        near = near & ~carry
        if plane % 8 == 6:
            active_idx = np.flatnonzero(near)
            comparison_idx, queries, block_idx, near, *counter_bits = (
                array[active_idx]
                for array in (comparison_idx, queries, block_idx, near, *counter_bits)
            )
            if not len(active_idx):
                break
    return comparison_idx, near


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)
