import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filinglake.llm.arrays import lengths_to_offsets, concat_ranges
from filinglake.llm.fm_index import FMIndex, WaveletTree
from filinglake.llm.substring_dedup import remove_duplicate_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
    words_of,
)


def reference_substring_dedup(texts, size):
    """Return each text's words after removing previously seen n-grams of `size` words."""
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        duplicate_positions = set()
        for start in range(len(words) - size + 1):
            if (ngram := tuple(words[start : start + size])) in seen:
                duplicate_positions.update(range(start, start + size))
            seen.add(ngram)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


def assert_matches_reference_dedup(spark, texts, size, **options):
    deduplicated_df = remove_duplicate_spans(
        with_conflicting_columns(create_texts_df(spark, texts)), size, **options
    )
    rows = deduplicated_df.orderBy("original.doc_id").collect()
    assert [row.original.text for row in rows] == texts
    for row, text, expected in zip(rows, texts, reference_substring_dedup(texts, size)):
        assert words_of(row.kept_text) == expected
        assert (row.n_words, row.n_words - row.n_removed) == (
            len(words_of(text)),
            len(expected),
        )
        assert row.n_removed or row.kept_text == text


def test_wavelet_tree_ranks():
    symbols = np.random.default_rng(0).integers(0, 11, 256)
    tree = WaveletTree(symbols)
    positions = np.arange(257)
    for symbol in range(16):
        expected = (symbols < symbol).sum() + lengths_to_offsets(symbols == symbol)
        assert (tree.sorted_rank(np.full(257, symbol), positions) == expected).all()


def passages_strategy(max_symbol):
    passage = st.tuples(
        st.integers(0, 60), st.lists(st.integers(1, max_symbol), max_size=25)
    )
    return st.lists(passage, min_size=1, max_size=8)


@given(indexed=passages_strategy(3), queries=passages_strategy(5))
@settings(max_examples=300, deadline=None, database=None)
def test_matching_statistics_equal_brute_force(indexed, queries):
    def flatten(items):
        origins, lengths = np.array(
            [(origin, len(symbols)) for origin, symbols in items]
        ).T
        symbols = np.array(
            [symbol for _, symbols in items for symbol in symbols], np.int32
        )
        return symbols, lengths_to_offsets(lengths), concat_ranges(origins, lengths)

    def get_suffixes(items):
        return [
            (origin + n, symbols[n:])
            for origin, symbols in items
            for n in range(len(symbols))
        ]

    def common_prefix_length(left, right):
        return [a == b for a, b in zip([*left, -1], [*right, -2])].index(False)

    queries = queries + indexed
    expected = [
        max(
            (
                common_prefix_length(suffix, other)
                for pos, other in get_suffixes(indexed)
                if pos < origin
            ),
            default=0,
        )
        for origin, suffix in get_suffixes(queries)
    ]
    assert (
        FMIndex(*flatten(indexed)).matching_statistics(*flatten(queries)).tolist()
        == expected
    )


@pytest.mark.parametrize("anchor_rows", [1024, 8])
def test_deduplicates_shared_passages_copies_and_periodic_texts(spark, anchor_rows):
    rng = random.Random(0)
    passage = generate_text(0, 80).split()
    long_text = generate_text(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[100_000:300_000],
        "la " * 500,
        "tick\ntock\t" * 200,
    ]
    texts += [
        f"{generate_text(1000 + period, period)} " * (20 // period + 2)
        for period in range(1, 25)
    ]
    for seed in range(2, 120):
        start = rng.randrange(60)
        excerpt = " ".join(passage[start : start + rng.choice([19, 20, 21, 55])])
        texts += [
            f"{generate_text(seed, seed % 30)}\n{excerpt}  {generate_text(-seed, seed % 7)}",
            generate_text(500, 33),
        ]
    rng.shuffle(texts)
    assert_matches_reference_dedup(spark, texts, 20, anchor_rows=anchor_rows)


@pytest.mark.parametrize(("size", "vocabulary"), [(1, 500), (5, 5), (12, 2)])
def test_deduplicates_random_repeats_in_small_vocabulary(spark, size, vocabulary):
    texts = [generate_text(seed, seed, vocabulary) for seed in range(90)]
    assert_matches_reference_dedup(spark, texts, size, anchor_rows=64)


def test_preserves_whitespace_and_handles_null_and_duplicate_ids(spark):
    rows = [(None, "one two three null"), (1, "one two three"), (1, "one two three")]
    rows += [
        (2, " Kept,\n\none  two\tthree then\r\nmore "),
        (3, "x y z"),
        (3, "x  y  z"),
    ]
    result = remove_duplicate_spans(
        create_df(spark, rows, "doc_id long, text string"), 3
    )
    result = result.orderBy("original.doc_id", "n_removed").collect()
    assert [row.n_removed for row in result] == [3, 0, 0, 3, 0, 3]
    assert [result[0].kept_text, result[3].kept_text] == [
        "null",
        " Kept,\n\nthen\r\nmore ",
    ]
