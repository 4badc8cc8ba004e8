import random
from collections import Counter

from pyspark.sql import functions as F

from filinglake.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, with_conflicting_columns


def count_paragraphs(text):
    return Counter(
        filter(None, (line.strip() for line in (text or "").encode().split(b"\n")))
    )


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprint_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    pairs = [
        (old_text, new_text)
        for old_text in EDGE_CASE_TEXTS
        for new_text in EDGE_CASE_TEXTS[:5]
    ]
    pairs += [
        ("a\nb\na", "b\r\n\n a "),
        (make_paragraphs(range(50_000)), make_paragraphs(range(1, 50_001))),
    ]
    pairs += [(make_paragraphs(range(3_000)), make_paragraphs(range(2_000, 5_000)))]
    pairs += [
        tuple(make_paragraphs(rng.choices(range(40), k=i % 50)) for _ in "ab")
        for i in range(300)
    ]
    old, new = F.col("old"), F.col("new")
    rows = (
        with_conflicting_columns(create_df(spark, pairs, "old string, new string"))
        .select(
            "old",
            "new",
            compare_versions(old, new).alias("found"),
            paragraph_digests(old).alias("old_digests"),
            paragraph_digests(new).alias("new_digests"),
            (fingerprint(old) == fingerprint(new)).alias("same_print"),
            compare_fingerprints(fingerprint(old), fingerprint(new)).alias(
                "from_prints"
            ),
        )
        .collect()
    )
    assert len(rows) == len(pairs)
    for row in rows:
        old_counts = count_paragraphs(row.old)
        new_counts = count_paragraphs(row.new)
        union_size = (old_counts | new_counts).total()
        assert row.found.likeness == (
            (old_counts & new_counts).total() / union_size if union_size else 1
        )
        assert sorted(row.found.removed) == sorted(
            {*row.old_digests} - {*row.new_digests}
        )
        assert sorted(row.found.added) == sorted(
            {*row.new_digests} - {*row.old_digests}
        )
        assert row.same_print == (old_counts == new_counts)
        assert (row.from_prints is None) == (row.found.cells > DEFAULT_CELLS)
        assert row.from_prints is None or tuple(row.from_prints) == row.found[:3]
    cells_by_paragraph_count = {len(row.old_digests): row.found.cells for row in rows}
    assert cells_by_paragraph_count[50_000] == DEFAULT_CELLS
    assert cells_by_paragraph_count[3_000] > 4_000


def test_comparison_with_null_fingerprint_returns_null(spark):
    texts_df = create_df(spark, [("text", None)], "text string, stored string")
    assert (
        texts_df.select(
            compare_fingerprints(fingerprint(texts_df.text), texts_df.stored)
        ).first()[0]
        is None
    )
