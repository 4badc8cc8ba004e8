import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from filinglake.llm.arrays import lengths_to_offsets
from filinglake.llm.language_id import (
    decode_best_spans,
    identify_language,
    filter_by_language_score,
    train,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_texts_df,
    with_conflicting_columns,
)

# Syllables for each synthetic test language.
SYLLABLES = {
    "soft": "la li lo mu me na ni wa",
    "hard": "kra tsk brz gok dur pft",
    "east": "жи да но ру ще ку",
    "far": "山 川 日 月 木",
}


def generate_language_text(language, num_words, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, 40, seed))
        for lang in SYLLABLES
        for seed in range(1, 60)
    ]
    rows += [
        (None, "no label"),
        ("soft", None),
        ("digits", "123 456"),
        ("silent", None),
    ]
    training_df = with_conflicting_columns(
        create_df(spark, rows, "lang string, text string")
    )
    return train(training_df, docs_per_language=30)


def predict_languages(spark, model, texts):
    predictions_df = create_texts_df(spark, texts).select(
        "doc_id", identify_language(F.col("text"), model)
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@pytest.mark.parametrize(("spread", "penalty"), [(10, 0), (10, 25), (2, 400)])
def test_span_scores_match_reference_viterbi(spread, penalty):
    offsets = lengths_to_offsets(np.array([0, 1, 5, 128, 0, 129, 2_000, 256]))
    scores = -np.random.default_rng(0).integers(0, spread, (3, offsets[-1]), np.int32)
    span_starts, languages = decode_best_spans(scores, offsets, penalty)
    labels = np.repeat(languages, np.diff(span_starts, append=offsets[-1]))
    for start, stop in zip(offsets, offsets[1:]):
        best_scores = np.zeros(3, int)
        for word_index in range(start, stop):
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty)
                + scores[:, word_index]
            )
        doc_labels = labels[start:stop]
        path_score = scores[
            doc_labels, range(start, stop)
        ].sum() - penalty * np.count_nonzero(np.diff(doc_labels))
        assert path_score == best_scores.max()


def test_segments_mixed_language_text_but_ignores_loanwords(spark, model):
    mixed = f"{generate_language_text('soft', 300)} {generate_language_text('hard', 50)}\n{generate_language_text('east', 1)} {generate_language_text('soft', 9)}"
    loanword = f"{generate_language_text('soft', 10)} {generate_language_text('hard', 1)} {generate_language_text('soft', 10).upper()}!"
    mixed, loanword, unspaced = predict_languages(
        spark, model, [mixed, loanword, "日月山川木日月"]
    )
    assert list(map(tuple, mixed.spans)) == [
        ("soft", 0, 300),
        ("hard", 300, 350),
        ("east", 350, 351),
        ("soft", 351, 360),
    ]
    assert (mixed.lang, mixed.score) == (
        "soft",
        pytest.approx(309 * 6 / (310 * 6 + 50 * 9)),
    )
    assert list(map(tuple, loanword.spans)) == [("soft", 0, 21)]
    assert unspaced.lang == "far"


def test_unseen_letters_fall_back_to_script(spark, model):
    cyrillic, greek = predict_languages(spark, model, ["эфъ", "αβγ δε"])
    assert (cyrillic.lang, cyrillic.score) == ("east", pytest.approx(1))
    assert greek.score == pytest.approx(1 / len(SYLLABLES))


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == sorted(SYLLABLES)
    texts = [*EDGE_CASE_TEXTS, "12 + 34 ́", generate_language_text("hard", 100_000)]
    for text, prediction in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        has_letters = any(map(str.isalpha, text or ""))
        assert prediction.lang in (SYLLABLES if has_letters else ["und"])
        assert bool(prediction.spans) == has_letters
        assert 0 <= prediction.score <= has_letters


def test_empty_model_predicts_undetermined(spark):
    empty_model = train(create_df(spark, [], "lang string, text string"))
    assert list(map(tuple, predict_languages(spark, empty_model, ["words"]))) == [
        ("und", 0, [])
    ]


def test_filter_keeps_high_confidence_documents_unchanged(spark, model):
    multilingual = " ".join(generate_language_text(lang, 20) for lang in SYLLABLES)
    texts = [
        generate_language_text("soft", 5),
        None,
        "1 2 3",
        multilingual,
        "αβγ δε",
        generate_language_text("east", 50),
    ]
    docs_df = with_conflicting_columns(create_texts_df(spark, texts))
    assert sorted(filter_by_language_score(docs_df, model).collect()) == sorted(
        docs_df.where("doc_id IN (0, 5)").collect()
    )
