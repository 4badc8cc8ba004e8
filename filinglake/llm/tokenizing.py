"""Load `tokenizers` library files and encode texts with a per-word token ID cache."""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from filinglake.llm.arrays import concat_lists, batch_slices, to_list_array
from filinglake.llm.words import Words, to_python_list

Encoder = Callable[[pa.Array], pa.Array]

WORD_BPE_FILE = "word_bpe_49k.json"
ID_LIST_TYPE = pa.list_(pa.int32())

# A split pattern that never matches whitespace, and normalizers that never cross word boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenizer_path(name: str = WORD_BPE_FILE, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(path: str) -> Broadcast[str]:
    """Broadcast a fixed-size tokenizer file so that executors do not need a local copy."""
    return SparkSession.active().sparkContext.broadcast(Path(path).read_text("utf-8"))


def ignores_spacing(config: dict) -> bool:
    """Return whether encoding word by word is known to match encoding the whole text."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    split = (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
    return (
        all(step in _WORD_NORMALIZERS for step in normalizers)
        and split.get("pattern") == {"Regex": _WORD_PATTERN}
        and (split["behavior"], split["invert"]) == ("Removed", True)
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    )


class CachedWordEncoder:
    """An encoder that caches the result of `encode` for each word, up to `budget` bytes."""

    def __init__(self, encode: Encoder, budget: int) -> None:
        self._encode, self._budget = encode, budget
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        distinct_words, word_indices = words.distinct()
        # It is cheaper to hash the batch's few words and probe with the much larger cache.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[hits]] = hits
        if len(misses := distinct_words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(pc.binary_slice(misses, 0, -1))]
            )
            self._words = pa.concat_arrays([self._words, misses])
        ids = concat_lists(
            self._ids.take(cache_indices).take(word_indices), words.bounds
        )
        while self._words.nbytes + self._ids.nbytes > self._budget:
            # Frequent words tend to be cached early, so evict the newest entries.
            keep_count = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:keep_count], self._ids[:keep_count]
        return ids


def as_strings(texts: pa.Array) -> list[str]:
    """Convert a string or UTF-8 binary array to Python strings. Nulls become empty strings."""
    return to_python_list(texts.cast(pa.large_string()).fill_null(""))


@lru_cache(maxsize=1)
def library_encoder(content: str, memo_bytes: int = 48 << 20) -> Encoder:
    """Build a `tokenizers`-backed encoder without special tokens, truncation or padding."""
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    config = json.loads(content)
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_each(texts: pa.Array) -> pa.Array:
        return pa.array(
            [np.array(encode_text(text), np.int32) for text in as_strings(texts)],
            ID_LIST_TYPE,
        )

    if not ignores_spacing(config):
        return encode_each
    if not config["added_tokens"]:
        return CachedWordEncoder(encode_each, memo_bytes)
    separator, separator_id = (
        config["added_tokens"][0][field] for field in ("content", "id")
    )

    def encode_joined(words: pa.Array) -> pa.Array:
        """Encode words in one call, separated by a special token, unless a word contains it."""
        ids = np.array(encode_text(f" {separator}".join(as_strings(words))), np.int32)
        separator_indices = np.flatnonzero(ids == separator_id)
        if len(separator_indices) != len(words) - 1:
            return encode_each(words)
        ends = np.append(separator_indices, len(ids)) - np.arange(len(words))
        return to_list_array(np.delete(ids, separator_indices), np.append(0, ends))

    def encode_in_batches(words: pa.Array) -> pa.Array:
        batches = batch_slices(pc.binary_length(words).to_numpy(), 4_096)
        return pa.concat_arrays([encode_joined(words[batch]) for batch in batches])

    return CachedWordEncoder(encode_in_batches, memo_bytes)
