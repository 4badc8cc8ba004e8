import pyarrow.parquet as pq

import corpus_pipeline
from filinglake.workspace import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_df,
    with_conflicting_columns,
    words_of,
)


def test_each_stage_produces_expected_output(spark, data_root):
    sample = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    english_docs = [words_of(row["text"]) for row in sample if row["lang"] == "en"]
    # Reverse the sample's word order to generate new texts in the same language.
    vocab = [
        word for words in english_docs for word in reversed(words) if word.isalpha()
    ]
    vocab = list(dict.fromkeys(vocab))
    original, clean, unique_prefix = (
        " ".join(vocab[i : i + 900]) for i in (0, 900, 1800)
    )
    injected_docs = {
        1000: original,
        1001: original.upper(),
        1002: f"{original} more",
        1003: f"{unique_prefix}\n{' '.join(vocab[100:160])}",
        1004: clean,
        1005: "12345 !!!",
        1006: None,
    }
    rows = [
        tuple((row | {"source": "hot"} if row["doc_id"] % 2 else row).values())
        for row in sample
    ]
    rows += 2 * [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in injected_docs.items()
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))

    results, schema = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = materialize(stage(spark, docs_df, ""))
        results.append(docs_df.collect())
    lang_filtered, doc_deduped, span_deduped, mixed, encoded = results

    def get_injected_docs(rows):
        return sorted(
            (row.doc_id, row.text) for row in rows if row.doc_id in injected_docs
        )

    def get_hot_source_fraction(rows):
        return sum(row.n_chars for row in rows if row.source == "hot") / sum(
            row.n_chars for row in rows
        )

    assert len(lang_filtered) >= 0.98 * len(sample)
    assert dict(get_injected_docs(lang_filtered)).keys() == {
        1000,
        1001,
        1002,
        1003,
        1004,
    }
    assert [doc_id for doc_id, _ in get_injected_docs(doc_deduped)] == [
        1000,
        1003,
        1004,
    ]
    assert get_injected_docs(span_deduped) == [
        (1000, original),
        (1003, f"{unique_prefix}\n"),
        (1004, clean),
    ]
    assert all(row.n_chars == len(row.text) for row in span_deduped)
    assert get_hot_source_fraction(mixed) < 0.6 * get_hot_source_fraction(span_deduped)
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded)


def test_handles_edge_case_and_empty_corpora(spark, odd_corpus, empty_corpus):
    assert corpus_pipeline.run_pipeline(spark, odd_corpus).count() > 100
    assert corpus_pipeline.run_pipeline(spark, empty_corpus).count() == 0
