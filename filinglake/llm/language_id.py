"""Language identification with support for mixed-language texts.

Each word is scored for every language by a character n-gram naive Bayes model trained on labelled
documents. Languages that do not use the word's script are excluded first. The Viterbi algorithm
then finds the label sequence with the highest total score, minus a penalty for each language
switch, so that a name or a loanword does not start its own span.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.llm import arrays
from filinglake.llm.tasks import (
    SLICE_BYTES,
    bounded_slices,
    apply_arrow_udf,
    map_batches,
)
from filinglake.llm.words import Words
from filinglake.workspace import materialize, release

UNDETERMINED = "und"

# Unicode blocks per script, as inclusive code point ranges. Other letters share a fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x2FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x2D00, 0x2D2F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NUM_SCRIPTS = len(SCRIPT_RANGES) + 1
# Minimum share of a language's words that must be in a script for the language to use that script.
MIN_SCRIPT_SHARE = 0.02

MAX_NGRAM_LENGTH = 5
# Number of n-gram hash buckets, reduced if needed to keep the model within MAX_MODEL_WEIGHTS.
NUM_BUCKETS = 1 << 17
MAX_MODEL_WEIGHTS = 1 << 23
# Scores are fixed-point integers at this scale, so that sums are independent of summation order.
UNITS_PER_NAT = 32
# Cap, in nats, on one word's evidence against a language. Does not apply to script mismatches.
WORD_EVIDENCE = 8
# The Viterbi pass is vectorized across chunks of this many words.
CHUNK_WORDS = 128


@dataclass(frozen=True)
class LanguageModel:
    """The n-gram bucket log probabilities and the scripts of each language."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def train(labelled_docs: DataFrame, docs_per_language: int = 20_000) -> LanguageModel:
    """Train a model on the `text` and `lang` columns. Rows with a null in either are skipped.

    Languages with more than `docs_per_language` documents are hash-sampled down to about that many
    whole texts. Texts are deduplicated so that a large group of duplicates cannot dominate a
    language. Labels whose texts contain no letters are dropped.
    """
    doc_counts = materialize(
        labelled_docs.where("lang IS NOT NULL").groupBy("lang").count()
    )
    languages = sorted(row.lang for row in doc_counts.collect())
    buckets = max(min(NUM_BUCKETS, MAX_MODEL_WEIGHTS // max(len(languages), 1)), 2)
    examples = labelled_docs.select("lang", "text").dropna().join(doc_counts, "lang")
    sample = examples.where(f"pmod(xxhash64(text), count) < {docs_per_language}")
    count_fn = partial(_count_features, languages=languages, buckets=buckets)
    feature_counts = map_batches(
        sample.select("lang", "text").distinct(), count_fn, "cell long, uses double"
    )
    feature_counts = (
        feature_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    release(doc_counts)

    counts = np.zeros((len(languages), buckets + NUM_SCRIPTS), np.float32)
    counts.ravel()[feature_counts["cell"].to_numpy()] = feature_counts[
        "uses"
    ].to_numpy()
    trained_ids = np.flatnonzero(counts[:, buckets:].any(axis=1))
    ngram_counts = counts[trained_ids, :buckets]
    script_counts = counts[trained_ids, buckets:]
    ngram_counts[:, 0] = 0
    probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    # Smoothing towards the cross-language mean treats small and large samples alike.
    weights = np.log(
        0.99 * probs + 0.01 * probs.sum(axis=0) / max(len(trained_ids), 1) + 1e-9
    )
    uses_script = script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        [languages[lang_id] for lang_id in trained_ids], weights, uses_script
    )


def identify_language(
    text: Column, model: LanguageModel, switch_penalty: float = 12.0
) -> Column:
    """Identify a text's language and return a struct of `lang`, `score` and `spans`.

    Each span has a `lang` and a word index range [`start`, `stop`). The text's language is the one
    whose spans contain the most letters. `score` is that share of the letters times the model's
    probability that they are in this language, so it is low for mixed, very short and unfamiliar
    texts. `switch_penalty` is in nats. Ties go to the language that sorts first.

    Returns `und` with score 0 and no spans if the text is null or has no letters, or if the model
    has no languages.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    penalty = round(switch_penalty * UNITS_PER_NAT)
    return apply_arrow_udf(
        lambda texts: _identify_batch(texts, broadcast_model.value, penalty),
        "lang string, score double, spans array<struct<lang string, start long, stop long>>",
        text,
        budget=SLICE_BYTES * 16 // max(len(model.languages), 16),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows, unchanged, whose `text` has an identified language scoring at least `min_score`."""
    scored = docs.select(
        F.struct("*").alias("row"),
        identify_language(F.col("text"), model).alias("found"),
    )
    is_accepted = (F.size("found.spans") > 0) & (F.col("found.score") >= min_score)
    return scored.where(is_accepted).select("row.*")


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookups: lowercased letter or mark (else 0), and letter script (else -1)."""
    lowercase = np.zeros(sys.maxunicode + 1, np.uint32)
    script = np.zeros(sys.maxunicode + 1, np.int8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            script[first : last + 1] = script_id
    categories = np.array(
        [unicodedata.category(chr(code))[0] for code in range(len(lowercase))]
    )
    for code in np.flatnonzero((categories == "L") | (categories == "M")).tolist():
        lowercase[code] = ord(chr(code).lower()[0])
    script[categories != "L"] = -1
    return lowercase, script


class _WordFeatures:
    """The letter count, main script and n-gram buckets of each distinct word.

    Any character other than a letter or mark is a boundary. An n-gram may begin or end with a
    boundary but not cross one; those that do are mapped to bucket 0, which is ignored.
    """

    def __init__(self, vocabulary: pa.Array, buckets: int) -> None:
        lowercase, script_lookup = _character_tables()
        text = " " + arrays.from_binary_array(vocabulary)[0].tobytes().decode(
            errors="replace"
        )
        codes = np.frombuffer(
            (text + " " * MAX_NGRAM_LENGTH).encode("utf-32-le"), np.uint32
        )
        self.offsets = np.flatnonzero(codes[: len(text)] == ord(" "))
        size = self.offsets[-1]

        script = script_lookup.take(codes[:size])
        self.letters = np.diff(arrays.lengths_to_offsets(script >= 0)[self.offsets])
        middle_letter = arrays.lengths_to_offsets(self.letters)[:-1] + self.letters // 2
        self.script = np.append(script[script >= 0], 0)[middle_letter]

        characters = lowercase.take(codes)
        is_word_char = characters > 0
        hashes = np.zeros(size, np.uint32)
        self.grams, within_word = [], np.ones(size, bool)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes + characters[offset : offset + size] + 1) * np.uint32(
                0x9E3779B1
            )
            hashes ^= hashes >> 15
            if offset < 2:
                valid = is_word_char[:size] | is_word_char[offset : offset + size]
            else:
                valid = within_word = (
                    within_word & is_word_char[offset - 1 : offset - 1 + size]
                )
            self.grams.append(((hashes % (buckets - 1) + 1) * valid).astype(np.intp))


def _count_features(
    batches: Iterator[pa.RecordBatch], languages: list[str], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's per-language counts: n-grams by bucket, followed by words by script."""
    totals = np.zeros((len(languages), buckets + NUM_SCRIPTS))
    for batch in batches:
        labels = pc.index_in(
            batch["lang"], pa.array(languages, batch["lang"].type)
        ).to_numpy()
        for label in np.unique(labels):
            texts = batch["text"].filter(labels == label)
            for text_slice in bounded_slices(texts):
                vocabulary, word_ids = Words.of(texts[text_slice]).distinct()
                features = _WordFeatures(vocabulary, buckets)
                word_counts = np.bincount(word_ids)
                position_weights = np.repeat(
                    word_counts, np.diff(features.offsets)
                ).astype(float)
                for ngrams in features.grams:
                    totals[label, :buckets] += np.bincount(
                        ngrams, position_weights, buckets
                    )
                script_weights = word_counts * (features.letters > 0)
                totals[label, buckets:] += np.bincount(
                    features.script, script_weights, NUM_SCRIPTS
                )
    yield pa.record_batch({"cell": np.flatnonzero(totals), "uses": totals[totals > 0]})


def _score_words(
    features: _WordFeatures, model: LanguageModel, penalty: int
) -> np.ndarray:
    """Return scores by language and distinct word, normalized so that the best language scores 0.

    A script mismatch scores so low that switching out of the language and back is always better.
    Words without letters, or in a script that no language uses, score the same for all languages.
    """
    is_candidate = model.scripts[:, features.script]
    log_probs = np.full(is_candidate.shape, -np.inf, np.float32)
    for lang_id in np.flatnonzero(is_candidate.any(axis=1)):
        position_scores = sum(
            model.weights[lang_id].take(ngrams) for ngrams in features.grams
        )
        log_probs[lang_id] = (
            np.add.reduceat(position_scores, features.offsets[:-1]) / MAX_NGRAM_LENGTH
        )
    is_neutral = ~is_candidate.any(axis=0) | (features.letters == 0)
    log_probs = np.where(is_neutral, 0, np.where(is_candidate, log_probs, -np.inf))
    evidence = np.rint(
        np.maximum(log_probs - log_probs.max(axis=0), -WORD_EVIDENCE) * UNITS_PER_NAT
    )
    return np.where(is_candidate | is_neutral, evidence, -2 * penalty - 1).astype(
        np.int32
    )


def decode_best_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and language of each span on the Viterbi paths.

    `scores` is indexed by language and word, and `bounds` splits the words into texts. Backtracking
    is vectorized across all texts, one span at a time.
    """
    is_span_start, best_lang = _viterbi_forward(scores, bounds, penalty)
    start_indices = np.flatnonzero(is_span_start)
    first, stop = bounds[:-1], bounds[1:]
    starts, languages = [], []
    while len(active := np.flatnonzero(stop > first)):
        first, last = first[active], stop[active] - 1
        lang_offset = best_lang[last] * len(best_lang)
        stop = (
            start_indices[start_indices.searchsorted(lang_offset + last, "right") - 1]
            - lang_offset
        )
        starts.append(stop)
        languages.append(best_lang[last])
    order = np.argsort(starts := np.concatenate(starts))
    return starts[order], np.concatenate(languages)[order]


def _viterbi_forward(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run the Viterbi forward pass.

    Returns a mask of whether the best path to each language and word starts a span there, and the
    best-scoring language at each word.

    Long texts are split into chunks that are processed in lockstep. A chunk is recomputed whenever
    the previous chunk's final state differs from its assumed initial state. Since no language
    trails the best by more than the penalty, states converge quickly and two passes usually suffice.
    """
    chunk_bounds = arrays.split_segments(bounds, CHUNK_WORDS)
    chunk_starts = chunk_bounds[:-1]
    chunk_lengths = np.diff(chunk_bounds)
    is_continuation = np.append(~np.isin(chunk_starts, bounds), False)
    is_span_start = np.empty(scores.shape, bool)
    best_lang = np.empty(scores.shape[1], np.int64)
    initial_state = np.zeros((len(scores), len(chunk_starts) + 1), np.int32)
    stale = np.arange(len(chunk_starts))
    while len(stale):
        stale = stale[np.argsort(-chunk_lengths[stale], stable=True)]
        state = initial_state.take(stale, axis=1)
        first_word = chunk_starts[stale]
        active_counts = np.searchsorted(
            -chunk_lengths[stale], -np.arange(chunk_lengths[stale[0]])
        )
        for step, count in enumerate(active_counts.tolist()):
            word_idx = first_word[:count] + step
            relative_scores = state[:, :count]
            is_span_start[:, word_idx] = relative_scores < -penalty
            total = np.maximum(relative_scores, -penalty) + scores.take(
                word_idx, axis=1
            )
            best_lang[word_idx] = total.argmax(axis=0)
            relative_scores[:] = total - total.max(axis=0)
        changed = is_continuation[stale + 1] & (
            initial_state[:, stale + 1] != state
        ).any(axis=0)
        stale = stale[changed] + 1
        initial_state[:, stale] = state[:, changed]
    is_span_start[:, chunk_starts[~is_continuation[:-1]]] = True
    return is_span_start, best_lang


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: int) -> pa.Array:
    words = Words.of(texts)
    labels = pa.array([*model.languages, UNDETERMINED])
    dominant = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    spans = np.zeros((4, 0), np.int64)
    if model.languages and words.bounds[-1]:
        vocabulary, word_ids = words.distinct()
        features = _WordFeatures(vocabulary, model.weights.shape[1])
        scores = _score_words(features, model, penalty).take(word_ids, axis=1)
        start, lang_ids = decode_best_spans(scores, words.bounds, penalty)
        text_idx = words.bounds.searchsorted(start, "right") - 1
        spans = np.stack(
            [text_idx, lang_ids, start, np.append(start[1:], len(word_ids))]
        )
        letter_counts = np.add.reduceat(features.letters[word_ids], start)
        span_scores = (
            np.add.reduceat(scores, start, axis=1, dtype=np.int64).T / UNITS_PER_NAT
        )

        has_letters = np.bincount(text_idx, letter_counts)[text_idx] > 0
        spans = spans[:, has_letters]
        rows, row_idx = np.unique(spans[0], return_inverse=True)
        dominant[rows], score[rows] = _dominant_languages(
            row_idx, spans[1], letter_counts[has_letters], span_scores[has_letters]
        )
    text_idx, lang_ids, start, stop = spans
    first_word = words.bounds[text_idx]
    span_lists = arrays.to_list_array(
        arrays.to_struct_array(
            lang=labels.take(lang_ids), start=start - first_word, stop=stop - first_word
        ),
        arrays.lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
    )
    return arrays.to_struct_array(
        lang=labels.take(dominant), score=score, spans=span_lists
    )


def _dominant_languages(
    text_idx: np.ndarray,
    lang_ids: np.ndarray,
    letter_counts: np.ndarray,
    span_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's dominant language and score, from its spans' letter counts and scores."""
    rows = np.arange(text_idx.max(initial=-1) + 1)
    letter_totals, evidence = np.zeros((2, len(rows), span_scores.shape[1]))
    np.add.at(letter_totals, (text_idx, lang_ids), letter_counts)
    dominant = letter_totals.argmax(axis=1)
    is_dominant = lang_ids == dominant[text_idx]
    np.add.at(evidence, text_idx[is_dominant], span_scores[is_dominant])
    odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    return dominant, letter_totals[rows, dominant] / letter_totals.sum(axis=1) * odds[
        rows, dominant
    ] / odds.sum(axis=1)
