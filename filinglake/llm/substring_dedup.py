"""Exact substring deduplication at the word level, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so text is sharded by content.
A window's *anchor* is its minimizer, the minimum hash of its word n-grams. A *passage* is a span of
a document whose windows all share an anchor. Identical windows have identical anchors, so:

1. Count the anchors. A passage with a unique anchor has no duplicates and is not shuffled.
2. Shard the remaining passages by anchor. Each shard indexes its distinct passages, queries the
   index with them, and emits a span wherever the matching statistics reach the threshold.
3. Salt frequent anchors across several shards. The first occurrence of a window in each of these
   shards is searched again as its own passage, anchored on the hash of the whole window.

Hashes are only used for partitioning. Text is compared word by word before it is removed.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.llm import arrays
from filinglake.llm.documents import DOCUMENT_KEY, select_with_document_key
from filinglake.llm.fm_index import FMIndex
from filinglake.llm.skew import with_group_aggregates
from filinglake.llm.tasks import (
    bounded_slices,
    apply_arrow_udf,
    map_batches,
    map_groups,
    shuffles_released,
)
from filinglake.llm.words import Words, to_python_list, hash_strings
from filinglake.workspace import materialize, materialize_with_metrics, release

# An anchor with more passages than this is salted.
ANCHOR_ROWS = 1_024

_SPAN_SCHEMA = "doc long, variant long, start int, stop int"
_PHRASE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_duplicate_spans(
    docs: DataFrame, min_words: int = 20, anchor_rows: int = ANCHOR_ROWS
) -> DataFrame:
    """Return the document key and word range [`start`, `stop`) of each duplicate span.

    Spans may overlap. They cover exactly the windows of `min_words` words that also occur at an
    earlier position, either in an earlier document or in the same one.
    """
    if min_words < 1 or anchor_rows < 2:
        raise ValueError("need at least one word per window and two rows per anchor")
    with shuffles_released(docs.sparkSession):
        anchors = _materialize_anchors(docs, min_words)
        candidate_spans = materialize(
            _collect_spans_by_document(
                _salt_shared_passages(anchors, anchor_rows), "anchor", "salt"
            )
        )
        release(anchors)
        candidate_docs = (
            select_with_document_key(docs, "text")
            .dropDuplicates(DOCUMENT_KEY)
            .join(candidate_spans, DOCUMENT_KEY)
        )
        passages = map_batches(
            candidate_docs,
            _extract_span_words,
            f"{_SPAN_SCHEMA}, anchor long, salt int, passage binary",
        )
        search_shard = partial(_find_repeated_spans, min_words=min_words)
        span_dfs = []
        while True:
            results_df, metrics = materialize_with_metrics(
                map_groups(
                    passages,
                    ["anchor", "salt"],
                    search_shard,
                    f"{_SPAN_SCHEMA}, passage binary",
                ),
                unsettled="count(passage)",
            )
            span_dfs.append(results_df.where("passage IS NULL").drop("passage"))
            if not metrics["unsettled"]:
                break
            windows = results_df.withColumn("anchor", F.xxhash64("passage"))
            passages = _salt_shared_passages(
                windows.where("passage IS NOT NULL"), anchor_rows
            )
        release(candidate_spans)
    return reduce(DataFrame.unionByName, span_dfs)


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 20, anchor_rows: int = ANCHOR_ROWS
) -> DataFrame:
    """Return each row as an `original` struct with `n_words`, `n_removed` and `kept_text`.

    Words covered by `find_duplicate_spans` are removed with their trailing whitespace, and all other
    formatting is preserved. Duplicates are detected on the input, so first occurrences are kept.
    Null texts stay null and have zero words. Null ids sort last, different texts with the same id
    are ordered by hash, and rows with the same id and text get the same result.
    """
    spans = _collect_spans_by_document(
        find_duplicate_spans(docs, min_words, anchor_rows)
    )
    docs_with_spans = select_with_document_key(docs, "struct(*) AS original").join(
        spans, DOCUMENT_KEY, "left"
    )
    result_schema = "n_words long, n_removed long, kept_text string"
    result_col = apply_arrow_udf(
        _remove_spans, result_schema, F.col("original.text"), F.col("spans")
    )
    return docs_with_spans.select("original", result_col.alias("cut")).selectExpr(
        "original",
        "cut.n_words",
        "cut.n_removed",
        "coalesce(cut.kept_text, original.text) AS kept_text",
    )


def _collect_spans_by_document(spans: DataFrame, *extra_columns: str) -> DataFrame:
    """Collect each document's distinct spans into an array, bounded by the document's length."""
    span = F.struct("start", "stop", *extra_columns)
    return spans.groupBy(*DOCUMENT_KEY).agg(F.collect_set(span).alias("spans"))


def _salt_shared_passages(passages: DataFrame, anchor_rows: int) -> DataFrame:
    """Keep passages with a shared anchor and add a `salt`, nonzero only for frequent anchors."""
    salt_by = "doc, variant, start"
    counted_df = with_group_aggregates(
        passages, "anchor", salt_by, "uses > 1", uses="count(*)"
    )
    salt_sql = f"IF(uses > {anchor_rows}, 1 + pmod(hash({salt_by}), ceil(uses / {anchor_rows})), 0)"
    return counted_df.selectExpr(*passages.columns, f"CAST({salt_sql} AS INT) AS salt")


def _materialize_anchors(docs: DataFrame, min_words: int) -> DataFrame:
    """Compute and materialize the position and anchor of every passage."""

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch["text"]):
                yield _split_into_passages(batch[chunk], min_words)

    return materialize(
        map_batches(
            select_with_document_key(docs, "text"),
            compute_anchors,
            f"{_SPAN_SCHEMA}, anchor long",
        )
    )


def _split_into_passages(docs: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Split documents into passages short enough that all windows in a passage overlap.

    N-grams are two fifths of the window length: shorter ones would repeat by chance more often, and
    longer ones would produce more passages. Text with a short period can repeat a window within one
    passage, so a passage with a nearby n-gram repeat is emitted twice to mark its anchor as shared.
    """
    words = Words.of(docs["text"])
    vocabulary, word_ids = words.distinct()
    ngram_hashes = word_hashes = hash_strings(to_python_list(vocabulary))[word_ids]
    ngram_size = max(2 * min_words // 5, 1)
    for shift in range(1, ngram_size):
        ngram_hashes = ngram_hashes[:-1] * _PHRASE_MULTIPLIER + word_hashes[shift:]
    ngrams_per_window = min_words - ngram_size + 1
    min_hashes = ngram_hashes
    has_repeat = np.zeros(len(ngram_hashes), bool)
    for shift in range(1, ngrams_per_window):
        min_hashes = np.minimum(min_hashes[:-1], ngram_hashes[shift:])
        has_repeat[:-shift] |= ngram_hashes[:-shift] == ngram_hashes[shift:]
    window_starts, windows_per_doc = words.windows(min_words)
    doc_idx = arrays.segment_ids(windows_per_doc)
    anchors = min_hashes[window_starts].view(np.int64)
    passage_offsets = arrays.split_segments(
        arrays.run_offsets(doc_idx, anchors), ngrams_per_window
    )
    passage_idx = arrays.segment_ids(
        1 + np.logical_or.reduceat(has_repeat[window_starts], passage_offsets[:-1])
    )
    first_window = passage_offsets[passage_idx]
    window_counts = np.diff(passage_offsets)[passage_idx]
    start = window_starts[first_window] - words.bounds[doc_idx[first_window]]
    return _build_span_batch(
        docs,
        doc_idx[first_window],
        start,
        start + window_counts + min_words - 1,
        anchor=anchors[first_window],
    )


def _build_span_batch(
    rows: pa.RecordBatch,
    row_idx: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    **extra_columns: object,
) -> pa.RecordBatch:
    """Build a record batch of spans, taking document keys from `rows` at `row_idx`."""
    key_columns = {name: rows[name].take(row_idx) for name in DOCUMENT_KEY}
    span_columns = {"start": start.astype(np.int32), "stop": stop.astype(np.int32)}
    return pa.record_batch(key_columns | span_columns | extra_columns)


def _extract_span_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each document's `spans` into one row per span, with its words in `passage`."""
    for batch in batches:
        for docs in (batch[chunk] for chunk in bounded_slices(batch["text"])):
            words, spans = Words.of(docs["text"]), docs["spans"].flatten()
            doc_idx, start, stop = _flatten_spans(docs["spans"])
            passages = words.phrases(
                words.bounds[doc_idx] + start, words.bounds[doc_idx] + stop
            )
            shard_key = {name: spans.field(name) for name in ("anchor", "salt")}
            yield _build_span_batch(
                docs,
                doc_idx,
                start,
                stop,
                **shard_key,
                passage=pa.array(passages, pa.binary()),
            )


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of span lists into arrays of row indices, starts and stops."""
    row_idx = arrays.segment_ids(pc.list_value_length(spans).fill_null(0).to_numpy())
    flat_spans = spans.flatten()
    return (
        row_idx,
        flat_spans.field("start").to_numpy(),
        flat_spans.field("stop").to_numpy(),
    )


def _find_repeated_spans(
    shard: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans (null `passage`) and unresolved windows (`passage` set)."""
    shard = shard.sort_by([(name, "ascending") for name in (*DOCUMENT_KEY, "start")])
    start = shard["start"].to_numpy()
    doc_offsets = arrays.run_offsets(*(shard[name].to_numpy() for name in DOCUMENT_KEY))
    positions = arrays.segment_ids(np.diff(doc_offsets)) << 32 | start

    encoded_passages = shard["passage"].dictionary_encode()
    passage_ids = encoded_passages.indices.to_numpy()
    words = Words.of(encoded_passages.dictionary)
    symbols = words.distinct()[1] + 1
    first_positions = positions[np.unique(passage_ids, return_index=True)[1]]
    index = FMIndex(
        symbols, words.bounds, arrays.concat_ranges(first_positions, words.counts)
    )

    # All copies of a passage after the first have the same statistics, so query only one of them.
    query_keys = 2 * passage_ids + (positions > first_positions[passage_ids])
    _, query_rows, row_to_query = np.unique(
        query_keys, return_index=True, return_inverse=True
    )
    query_lengths = words.counts[passage_ids[query_rows]]
    query_offsets = arrays.lengths_to_offsets(query_lengths)
    word_idx = arrays.concat_ranges(0, query_lengths)
    match_lengths = index.matching_statistics(
        symbols[
            arrays.concat_ranges(words.bounds[passage_ids[query_rows]], query_lengths)
        ],
        query_offsets,
        arrays.concat_ranges(positions[query_rows], query_lengths),
    )
    is_duplicate = match_lengths >= min_words
    span_start = np.minimum.reduceat(
        np.where(is_duplicate, word_idx, len(word_idx)), query_offsets[:-1]
    )[row_to_query]
    span_stop = np.maximum.reduceat(
        np.where(is_duplicate, word_idx + match_lengths, 0), query_offsets[:-1]
    )[row_to_query]
    row_idx = np.flatnonzero(span_stop)
    null_passages = pa.nulls(len(row_idx), pa.binary())
    yield _build_span_batch(
        shard,
        row_idx,
        (start + span_start)[row_idx],
        (start + span_stop)[row_idx],
        passage=null_passages,
    )

    window_counts = np.where(
        shard["salt"].to_numpy() > 0, words.counts[passage_ids] - min_words + 1, 0
    )
    row_idx = arrays.segment_ids(window_counts)
    window_idx = arrays.concat_ranges(0, window_counts)
    is_unresolved = ~is_duplicate[query_offsets[row_to_query[row_idx]] + window_idx]
    row_idx = row_idx[is_unresolved]
    window_idx = window_idx[is_unresolved]
    first_word = words.bounds[passage_ids[row_idx]] + window_idx
    span_start = start[row_idx] + window_idx
    window_texts = pa.array(
        words.phrases(first_word, first_word + min_words), pa.binary()
    )
    yield _build_span_batch(
        shard, row_idx, span_start, span_start + min_words, passage=window_texts
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove `spans` and return word counts with the remaining text, which is null if unchanged."""
    words = Words.of(texts)
    doc_idx, start, stop = _flatten_spans(spans)
    order = np.lexsort((start, doc_idx))
    doc_idx = doc_idx[order]
    start = start[order]
    stop = stop[order]
    first_word = words.bounds[doc_idx] + start
    running_max_stop = np.maximum.accumulate(words.bounds[doc_idx] + stop)
    interval_ids = np.cumsum(first_word > np.roll(running_max_stop, 1))
    interval_offsets = arrays.run_offsets(doc_idx, interval_ids)
    doc_idx = doc_idx[interval_offsets[:-1]]
    first_word = first_word[interval_offsets[:-1]]
    stop = running_max_stop[interval_offsets[1:] - 1]
    words_removed = np.bincount(doc_idx, stop - first_word, len(texts)).astype(np.int64)

    data, offsets = arrays.from_binary_array(texts)
    word_starts = np.append(
        words.source_ends - np.diff(words.starts) + 1, len(data) + len(texts)
    )
    byte_start = word_starts[first_word] - doc_idx
    byte_stop = np.minimum(word_starts[stop] - doc_idx, offsets[doc_idx + 1])
    segment_lengths = np.diff(
        np.stack([byte_start, byte_stop], axis=1).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    bytes_removed = np.bincount(doc_idx, byte_stop - byte_start, len(texts)).astype(
        np.int64
    )
    kept_binary = arrays.to_binary_array(
        kept_bytes, offsets - arrays.lengths_to_offsets(bytes_removed)
    )
    kept_text = pc.if_else(words_removed > 0, kept_binary, None).cast(pa.string())
    return arrays.to_struct_array(
        n_words=words.counts, n_removed=words_removed, kept_text=kept_text
    )
