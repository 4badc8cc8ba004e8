import math
from collections import Counter

import numpy as np
import pytest

from filinglake.llm.mixing import MixTarget, find_exponent, mix_sources
from tests.llm.corpus import (
    create_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)

SCHEMA = "doc_id long, text string, source string"
TOKENS = np.array([10, 300, 10_000])
SOURCES = np.array([3, 2, 1])


def compute_expected_weights(target):
    raw_weights = np.repeat(TOKENS, SOURCES) ** find_exponent(TOKENS, SOURCES, target)
    return raw_weights / raw_weights.sum()


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    weights = compute_expected_weights(MixTarget(entropy=0.8, max_epochs=1_000))
    assert -(weights @ np.log(weights)) == pytest.approx(0.8 * math.log(6))
    capped_weights = compute_expected_weights(
        MixTarget(entropy=0.8, max_epochs=3, budget=0.5)
    )
    assert capped_weights[0] * 0.5 * (TOKENS @ SOURCES) / 10 == pytest.approx(3)
    assert find_exponent(TOKENS, SOURCES, MixTarget(entropy=0.01)) == 1
    with pytest.raises(ValueError):
        MixTarget(max_epochs=2, budget=3)


def test_sampling_fills_token_budgets_and_repeats_documents_evenly(spark):
    sources = ["hot"] * 1500 + ["warm"] * 300 + [None] * 100 + ["rare"] * 40
    rows = [
        (i, generate_text(i, 5 + i % 40), source) for i, source in enumerate(sources)
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    samples = mix_sources(docs_df).collect()

    token_counts = Counter()
    for _, text, source in rows:
        token_counts[source] += len(words_of(text))
    (exponent,) = {row.exponent for row in samples}
    assert 0 < exponent < 1
    for source, num_tokens in token_counts.items():
        source_samples = [row for row in samples if row.original.source == source]
        weight = num_tokens**exponent / sum(
            count**exponent for count in token_counts.values()
        )
        assert source_samples[0].weight == pytest.approx(weight)
        assert sum(row.n_tokens for row in source_samples) == pytest.approx(
            weight * token_counts.total(), abs=23
        )
        first_half_tokens = sum(
            row.n_tokens for row in source_samples if row.position < 0.5
        )
        assert first_half_tokens == pytest.approx(source_samples[0].budget / 2, abs=23)
        counts_by_doc = Counter(row.original.doc_id for row in source_samples)
        counts = [
            counts_by_doc[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1 and max(counts) <= 4

    def get_sample_keys(rows):
        return sorted((row.original.doc_id, row.epoch, row.position) for row in rows)

    assert get_sample_keys(
        mix_sources(docs_df.repartition(7)).collect()
    ) == get_sample_keys(samples)
    assert get_sample_keys(mix_sources(docs_df, seed=1).collect()) != get_sample_keys(
        samples
    )


def test_single_source_keeps_all_non_blank_rows(spark):
    valid_rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", "s"),
        (2, generate_text(0, 100_000), "s"),
    ]
    docs_df = create_df(
        spark, [*valid_rows, (3, None, "s"), (4, " ", "s"), (5, "", "wordless")], SCHEMA
    )
    samples = [tuple(row.original) for row in mix_sources(docs_df).collect()]
    assert Counter(samples) == Counter(valid_rows)
