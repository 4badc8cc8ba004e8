import math

import numpy as np
import pyarrow as pa
import pytest

from filinglake.llm.embedding_dedup import (
    MAX_PIVOTS,
    PivotIndex,
    find_near_duplicate_vectors,
    nearest_pivots,
)
from tests.llm.corpus import (
    create_df,
    find_connected_components,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, generate a random unit vector with the given cosine similarity."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def find_near_duplicates(spark, matrix):
    vectors_df = with_conflicting_columns(
        create_df(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    )
    return sorted(find_near_duplicate_vectors(vectors_df).collect())


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((300, 64)))
    cluster = generate_vectors_at_cosine(rng, np.repeat(base[:1], 400, axis=0), 0.999)
    chain = [base[2:3]]
    for _ in range(30):
        chain.append(generate_vectors_at_cosine(rng, chain[-1], 0.973))
    matrix = rng.permutation(
        np.vstack([base, cluster, cluster[:50], [base[1]] * 200, *chain[1:]])
    )
    adjacency = l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95
    roots = find_connected_components(
        len(matrix), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    expected = [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in enumerate(roots)
    ]
    assert list(map(tuple, find_near_duplicates(spark, matrix))) == expected


def test_cluster_near_threshold_counts_each_matching_candidate_pair_once(spark):
    rng = np.random.default_rng(3)
    center = l2_normalize(rng.standard_normal((1, 64)))
    matrix = generate_vectors_at_cosine(
        rng, np.repeat(center, 1_500, axis=0), math.sqrt(0.95)
    )
    index = PivotIndex.for_rows(len(matrix))
    pivot_ids = np.array(nearest_pivots(pa.array(matrix.tolist()), index).to_pylist())

    def count_shared_pivots(top_k):
        membership = np.eye(index.pivots)[pivot_ids[:, :top_k]].sum(axis=1)
        return membership @ membership.T

    is_similar = (matrix @ matrix.T >= 0.95) & ~np.eye(len(matrix), dtype=bool)
    adjacency = (
        is_similar
        & (count_shared_pivots(index.posted) >= 2)
        & (count_shared_pivots(index.described) >= index.min_shared)
    )
    assert 0.2 < is_similar.mean() < 0.8
    assert adjacency.sum() >= 0.9 * is_similar.sum()
    assert [
        row.n_links for row in find_near_duplicates(spark, matrix)
    ] == adjacency.sum(axis=1).tolist()


def test_high_recall_at_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((1000, 64)))
    above = generate_vectors_at_cosine(rng, base[:500], 0.95001)
    below = generate_vectors_at_cosine(rng, base[500:], 0.94999)
    degrees = [
        row.n_links
        for row in find_near_duplicates(spark, np.vstack([base, 7 * above, below]))
    ]
    assert sum(degrees[:500]) >= 0.95 * 500
    assert not any(degrees[500:1000])


@pytest.mark.parametrize("width", [64, 256])
def test_high_recall_with_max_pivots(width):
    rng = np.random.default_rng(2)
    index = PivotIndex(MAX_PIVOTS)
    base = l2_normalize(rng.standard_normal((400, width)))
    pivot_ids = (
        nearest_pivots(pa.array(vectors.tolist()), index).to_pylist()
        for vectors in (base, generate_vectors_at_cosine(rng, base, 0.95))
    )
    is_candidate = [
        len({*left[: index.posted]} & {*right[: index.posted]}) >= 2
        and len({*left} & {*right}) >= index.min_shared
        for left, right in zip(*pivot_ids)
    ]
    assert np.mean(is_candidate) >= 0.9


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = list(enumerate(2 * invalid_vectors))
    rows += [(20, [1.0]), (21, [1.0, 2.0]), (21, [1.0, 2.0]), (22, [1e300, 2e300])]
    rows += [(None, [1e-300, 2e-300]), (23, [1.0, 2.0, 0.0]), (24, [-1.0, -2.0])]
    actual = find_near_duplicate_vectors(
        create_df(spark, rows, VECTORS_SCHEMA)
    ).collect()
    singletons = [(i, 0, i, True) for i in [*range(14), 20, 23, 24]]
    duplicates = [
        (21, 3, 21, True),
        (21, 3, 21, True),
        (22, 3, 21, False),
        (None, 3, 21, False),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(
        singletons + duplicates, key=str
    )
