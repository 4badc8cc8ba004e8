import random
from collections import Counter
from itertools import combinations

import pyarrow as pa

from filinglake.llm import components
from filinglake.llm.ordering import with_id_range
from filinglake.llm.skew import (
    TILE_KEY,
    assign_tiles,
    salted_left_join,
    partner_ranges,
    with_group_aggregates,
)
from filinglake.llm.tasks import _align_batches_to_groups
from tests.llm.corpus import create_df, find_connected_components


def test_finds_connected_components_without_local_contraction(spark, monkeypatch):
    monkeypatch.setattr(components, "map_batches", lambda edges_df, *_: edges_df)
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(60, 120)), (7, 7)]
    edges += [(rng.randrange(120, 199), rng.randrange(120, 199)) for _ in range(50)]
    roots_df = components.find_component_roots(
        create_df(spark, edges, components.EDGE_SCHEMA)
    )
    expected = [
        pair
        for pair in enumerate(find_connected_components(200, edges))
        if pair[0] != pair[1]
    ]
    assert sorted(map(tuple, roots_df.collect())) == expected


def test_each_pair_in_bucket_is_compared_in_exactly_one_bounded_tile(spark):
    bucket_sizes = {1: 400, 2: 3, 3: 1}
    postings = [
        (bucket, 1000 * bucket + i)
        for bucket, size in bucket_sizes.items()
        for i in range(size)
    ]
    tiles_df = assign_tiles(
        create_df(spark, postings, "bucket long, node long"), whole_rows=4
    )
    (batch,) = (
        tiles_df.orderBy(*TILE_KEY, "slice").toArrow().combine_chunks().to_batches()
    )
    nodes = batch["node"].to_pylist()
    pairs = [
        tuple(sorted((node, other)))
        for node, start, stop in zip(nodes, *partner_ranges(batch))
        for other in nodes[start:stop]
    ]
    assert sorted(pairs) == [
        (a, b) for (x, a), (y, b) in combinations(postings, 2) if x == y
    ]
    assert (
        max(Counter(zip(*batch.select(TILE_KEY).to_pydict().values())).values()) < 130
    )


def test_salted_joins_match_unsalted_joins(spark):
    skewed_df = create_df(
        spark, [(i, i if i % 3 else 0) for i in range(300)], "id long, key long"
    )
    aggregated_df = with_group_aggregates(
        skewed_df, "key", "id", "size > 1", size="count(*)", top="max(id)"
    )
    assert sorted(map(tuple, aggregated_df.collect())) == [
        (0, i, 100, 297) for i in range(0, 300, 3)
    ]
    lookup_df = create_df(
        spark, [(0, "hot"), (1, "cold"), (3, "unused")], "key long, name string"
    )
    assert sorted(
        salted_left_join(skewed_df, lookup_df, "key", "id").collect()
    ) == sorted(skewed_df.join(lookup_df, "key", "left").collect())


def test_groups_are_not_split_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3], [4])
    ]
    batch_keys = [
        batch["key"].to_pylist()
        for batch in _align_batches_to_groups(iter(batches), ["key"])
    ]
    assert batch_keys == [[1, 1], [2, 2, 2, 2], [3, 4]]


def test_id_ranges_preserve_order_and_split_skewed_ids(spark):
    ids = [*range(-100, 0), *[5] * 200, 2**62, 2**62 + 1, 2**63 - 1, *[None] * 200]
    ids_df = create_df(
        spark,
        [(row_id, i / 1000) for i, row_id in enumerate(ids)],
        "id long, tie double",
    )
    ranges = [
        row.id_range
        for row in with_id_range(ids_df, "id", 10, "tie").orderBy("tie").collect()
    ]
    assert ranges == sorted(ranges) and max(Counter(ranges).values()) < 60
