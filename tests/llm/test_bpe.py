import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filinglake.llm import bpe
from filinglake.llm.tokenizing import (
    ID_LIST_TYPE,
    WORD_BPE_FILE,
    CachedWordEncoder,
    library_encoder,
    tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)

FRAGMENT_STRATEGY = st.sampled_from(
    [" ", "\n", "'s", "a", "in", "!", "́", "Σ", "<|startoftext|>", "<|"]
)
TEXT_STRATEGY = st.lists(FRAGMENT_STRATEGY | st.text(max_size=4), max_size=30).map(
    "".join
)


@cache
def loaded(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text("utf-8")
    return (
        Tokenizer.from_str(tokenizer_json),
        bpe.Codec(tokenizer_json),
        library_encoder(tokenizer_json),
    )


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
@example(texts=EDGE_CASE_TEXTS)
@example(texts=[None])
@settings(max_examples=150, deadline=None, database=None)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    tokenizer, codec, cached_encoder = loaded(name)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert (
        ids.to_pylist()
        == cached_encoder(pa.array(texts, pa.string())).to_pylist()
        == expected
    )
    assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_column_functions_handle_edge_case_and_long_texts(spark):
    tokenizer = loaded(WORD_BPE_FILE)[0]
    path = tokenizer_path()
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 40_000)]
    docs_df = with_conflicting_columns(create_texts_df(spark, texts))
    encoded_df = docs_df.select(
        "doc_id", "text", bpe.encode(F.col("text"), path).alias("ids")
    )
    rows = encoded_df.select(
        "doc_id",
        "ids",
        bpe.decode(F.col("ids"), path),
        bpe.round_trip(F.col("text"), path),
    ).collect()
    assert len(rows) == len(texts)
    for doc_id, ids, decoded, round_trip in rows:
        assert (
            ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        )
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(round_trip) == (ids, decoded)


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = create_df(
        spark,
        [(1, None), (2, []), (3, [0, None, -1, 10**6, 1])],
        "n int, ids array<int>",
    )
    decoded_df = ids_df.select("n", bpe.decode(F.col("ids"), tokenizer_path()))
    assert sorted(map(tuple, decoded_df.collect())) == [(1, ""), (2, ""), (3, '! "')]


def test_cache_eviction_does_not_change_results():
    encoder = CachedWordEncoder(
        lambda words: pa.array(map(list, words.to_pylist()), ID_LIST_TYPE), budget=500
    )
    for text in (generate_text(seed, 100, 150) for seed in range(5)):
        assert encoder(pa.array([text])).to_pylist() == [
            list(text.replace(" ", "").encode())
        ]


def test_rejects_unsupported_tokenizers():
    config = json.loads(Path(tokenizer_path()).read_text("utf-8"))
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(json.dumps(config))
    with pytest.raises(ValueError, match="later merge"):
        bpe.MergeTable(np.array([[2, 0, 3], [0, 1, 2]]))
