import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from filinglake.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    find_connected_components,
    create_texts_df,
    with_conflicting_columns,
    words_of,
)


def plain_fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_popcount(radius):
    rng = random.Random(radius)
    centers = [rng.getrandbits(64) for _ in range(4)]
    fingerprints = [
        rng.choice(centers)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(300)
    ]
    starts = np.array([rng.randrange(301) for _ in fingerprints])
    stops = np.array([rng.randint(start, 300) for start in starts])
    pair_batches = simhash.find_pairs_within_radius(
        np.array(fingerprints, np.uint64), starts, stops, radius
    )
    assert sorted(
        pair for left, right in pair_batches for pair in zip(left, right)
    ) == [
        (i, j)
        for i in range(300)
        for j in range(starts[i], stops[i])
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    ("count", "tables"), [(0, 5), (10**6, 5), (10**9, 15), (10**11, 35)]
)
def test_fingerprints_within_radius_share_bucket_key_at_any_corpus_size(count, tables):
    masks = simhash.build_table_masks(count, 4)
    rng = random.Random(0)
    assert len(masks) == tables
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


@pytest.mark.parametrize("bucket_rows", [simhash.BUCKET_ROWS, 2])
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(2)
    mutated_words = generate_text(1, 400).split()
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 30_000)]
    for step in range(120):
        mutated_words[rng.randrange(400)] = f"Edit{step}"
        texts += [
            " ".join(mutated_words),
            generate_text(step + 2, 30),
            "One Common Text",
        ]
    rng.shuffle(texts)
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert sum(fingerprints[a] != fingerprints[b] for a, b in edges) > 100
    groups_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(create_texts_df(spark, texts))
    )
    actual = sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    )
    assert actual == list(
        zip(
            range(len(texts)),
            fingerprints,
            find_connected_components(len(texts), edges),
        )
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (9, a.upper()),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (None, d),
    ]
    rows += [(3, None), (2, "")]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string")
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(
        ((row.doc_id, row.text) for row in deduped_df.collect()), key=str
    ) == sorted([(5, a), (5, b), (None, c), (None, d), (2, "")], key=str)
    component_ids = [
        row.component_id
        for row in simhash.find_near_duplicate_groups(docs_df).collect()
    ]
    assert sorted(component_ids, key=str) == [2, 2, 5, 5, 5, 5, 5, None, None, None]
