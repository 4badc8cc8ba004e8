import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from filinglake.llm import duckdb_sql, queries
from filinglake.llm.tokenizing import tokenizer_path
from tests.llm.corpus import assert_matches_corpus_sql

QUERIES = [
    queries.formatted_conversations,
    queries.embedding_groups,
    queries.bpe_round_trip,
    queries.simhash_groups,
    queries.source_mix,
    queries.token_file_round_trip,
    queries.document_languages,
    queries.repeated_words_removed,
    queries.archive_round_trip,
]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_words_removed, duckdb_sql.REPEATED_WORDS_SQL),
        (queries.archive_round_trip, duckdb_sql.ARCHIVE_RECORDS_SQL),
    ],
    ids=["repeated words", "archive records"],
)
def test_query_matches_reference_sql(spark, odd_corpus, query, sql):
    assert_matches_corpus_sql(query(spark, odd_corpus), odd_corpus, sql)


def test_token_queries_match_reference_tokenizer(spark, odd_corpus):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    docs = (
        pq.read_table(f"{odd_corpus}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    encoded_docs = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in docs["text"]
    ]

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert sorted(map(tuple, queries.bpe_round_trip(spark, odd_corpus).collect())) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in zip(docs["doc_id"], encoded_docs)
    ]
    offsets = accumulate((len(ids) + 1 for ids in encoded_docs), initial=0)
    assert sorted(
        map(tuple, queries.token_file_round_trip(spark, odd_corpus).collect())
    ) == [
        (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        for doc_id, offset, ids in zip(docs["doc_id"], offsets, encoded_docs)
    ]


def test_language_id_accuracy_on_held_out_documents(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    labels = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    labels = dict(zip(labels["doc_id"], labels["lang"]))
    rows = queries.document_languages(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
