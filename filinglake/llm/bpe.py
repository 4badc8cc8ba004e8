"""Byte-pair encoding and decoding, with merges applied through an index of pair occurrences.

Instead of merging word by word, a task concatenates all new pre-tokens from its rows and indexes
every adjacent symbol pair by merge rank. Only ranks that occur are processed, in ascending order.
Each merge is applied at all of its positions at once, and the resulting pairs are added to the
index.

Normalization and pre-tokenization are delegated to the `tokenizers` library because they depend on
its Unicode tables. Special tokens, merging and decoding are handled here.
"""

import heapq
import json
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from filinglake.llm import arrays
from filinglake.llm.tasks import apply_arrow_iter_udf
from filinglake.llm.tokenizing import (
    CachedWordEncoder,
    as_strings,
    ignores_spacing,
    broadcast_tokenizer,
)
from filinglake.llm.words import to_python_list

SENTINEL = -1

# Bytes of text encoded per slice, and the size of each Python worker's word-to-ids cache.
SLICE_BYTES = 3 << 20
CACHE_BYTES = 28 << 20

# Byte-level vocabularies map these bytes to the same code points, and the rest to U+0100 onward.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHARACTER = dict(
    enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), 0x100)
)
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode(text: Column, tokenizer_file: str) -> Column:
    """Encode the full text as token ids. Null or empty text yields an empty array.

    No special tokens are added, but any that appear literally in the text are mapped to their ids.
    """
    tokenizer_bc = broadcast_tokenizer(tokenizer_file)
    return apply_arrow_iter_udf(
        lambda texts: _get_codec(tokenizer_bc.value).encode(texts),
        "array<int>",
        text,
        SLICE_BYTES,
    )


def decode(ids: Column, tokenizer_file: str) -> Column:
    """Decode token ids to text, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are
    skipped, and a null array yields an empty string.
    """
    tokenizer_bc = broadcast_tokenizer(tokenizer_file)
    return apply_arrow_iter_udf(
        lambda batch: _get_codec(tokenizer_bc.value).decode(batch),
        "string",
        ids,
        SLICE_BYTES // 4,
    )


def round_trip(text: Column, tokenizer_file: str) -> Column:
    """Encode and decode in one pass, returning a struct of `ids` and `decoded` text."""
    tokenizer_bc = broadcast_tokenizer(tokenizer_file)

    def encode_decode(texts: pa.Array) -> pa.Array:
        codec = _get_codec(tokenizer_bc.value)
        ids = codec.encode(texts)
        return arrays.to_struct_array(ids=ids, decoded=codec.decode(ids))

    return apply_arrow_iter_udf(
        encode_decode, "ids array<int>, decoded string", text, SLICE_BYTES
    )


class MergeTable:
    """A BPE merge lookup table, built from (left, right, result) id rows in rank order."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = table
        left, right, result = table.T
        ranks = np.arange(len(table))
        creation_rank = np.full(table.max(initial=0) + 1, SENTINEL)
        np.maximum.at(creation_rank, result, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError("a merge uses a token that a later merge makes")
        self._ranks = np.argsort(left << 32 | right)
        self._pairs = np.append(
            (left << 32 | right)[self._ranks], np.iinfo(np.int64).max
        )

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the mergeable symbol pairs and their merge ranks."""
        pairs = left.astype(np.int64) << 32 | right
        positions = self._pairs.searchsorted(pairs)
        (matches,) = (self._pairs[positions] == pairs).nonzero()
        return matches, self._ranks[positions[matches]]


class PairIndex:
    """A doubly linked list of symbols, with pair positions indexed by merge rank.

    `symbols` has a SENTINEL after every pre-token. Positions invalidated by a merge stay in the
    index and are filtered out when their rank is processed.
    """

    def __init__(self, symbols: np.ndarray, merges: MergeTable) -> None:
        self._symbols, self._merges = symbols, merges
        self._next = np.roll(np.arange(len(symbols)), -1)
        self._previous = np.roll(np.arange(len(symbols)), 1)
        self._positions: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        self._active: list[int] = []
        self._file(np.flatnonzero(symbols != SENTINEL))

    def merged(self) -> np.ndarray:
        """Apply all merges and return the symbols, with SENTINEL at the vacated positions."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        return self._symbols

    def _file(self, positions: np.ndarray) -> None:
        left = self._symbols[positions]
        right = self._symbols[self._next[positions]]
        matches, ranks = self._merges.find(left, right)
        if not len(matches):
            return
        order = ranks.argsort()
        positions = positions[matches[order]]
        ranks = ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:stop])

    def _apply(self, rank: int) -> None:
        left, right, result = self._merges.table[rank].tolist()
        pos = np.concatenate(self._positions.pop(rank))
        pos = pos[
            (self._symbols[pos] == left) & (self._symbols[self._next[pos]] == right)
        ]
        if not len(pos):
            return
        if left == right:
            pos = self._without_overlaps(np.sort(pos))
        right_pos = self._next[pos]
        self._symbols[pos], self._symbols[right_pos] = result, SENTINEL
        self._next[pos] = next_pos = self._next[right_pos]
        self._previous[next_pos] = pos
        prev_pos = self._previous[pos]
        # Deduplicate positions so that a pair of two newly merged symbols is indexed only once.
        adjacent = self._symbols[prev_pos] == result
        self._file(
            np.union1d(prev_pos, pos)
            if adjacent.any()
            else np.concatenate([prev_pos, pos])
        )

    def _without_overlaps(self, pos: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        runs = arrays.run_offsets(
            np.cumsum(np.append(True, self._next[pos[:-1]] != pos[1:]))
        )
        return pos[arrays.concat_ranges(0, np.diff(runs)) % 2 == 0]


class Codec:
    """A byte-level BPE encoder and decoder, built from a tokenizer file's JSON content."""

    def __init__(self, content: str) -> None:
        config = json.loads(content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        _validate_tokenizer_config(config)
        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

        vocab = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        table = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(np.array(table, np.int64).reshape(-1, 3))
        # Token id of each byte-level character: row 0 within a pre-token, row 1 at its end.
        self._alphabet = np.full((2, max(_BYTE_OF_CHARACTER) + 1), SENTINEL, np.int32)
        for code_point in [*_VISIBLE_BYTES, *_BYTE_OF_CHARACTER]:
            end_of_word_token = chr(code_point) + (model["end_of_word_suffix"] or "")
            self._alphabet[:, code_point] = (
                vocab[chr(code_point)],
                vocab[end_of_word_token],
            )

        self._restores_bytes = config["decoder"] is not None
        id_to_bytes = {
            token_id: self._spelled(token) for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        cache_words = ignores_spacing(config)
        self.encode = (
            CachedWordEncoder(self._encode, CACHE_BYTES)
            if cache_words
            else self._encode
        )

    def _spelled(self, token: str) -> bytes:
        if self._restores_bytes:
            return token.translate(_BYTE_OF_CHARACTER).encode("latin-1")
        return token.encode()

    def _encode(self, texts: pa.Array) -> pa.Array:
        """Pre-tokenize, run BPE on the distinct pre-tokens, and reassemble the ids of each text."""
        piece_indices: dict[str, int] = {}
        special_indices = {token: i for i, token in enumerate(self._special)}
        n_special = len(special_indices)
        indices = []
        offsets = [0]
        for text in as_strings(texts):
            for part in self._around_special.split(text):
                if part in special_indices:
                    indices.append(special_indices[part])
                    continue
                for piece, _ in self._split(self._normalize(part)):
                    indices.append(
                        piece_indices.setdefault(piece, n_special + len(piece_indices))
                    )
            offsets.append(len(indices))
        piece_ids = self._merge(list(piece_indices))
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], piece_ids.type
        )
        ids = pa.concat_arrays([special_ids, piece_ids]).take(
            np.array(indices, np.int64)
        )
        return arrays.concat_lists(ids, np.array(offsets))

    def _merge(self, pieces: list[str]) -> pa.Array:
        characters = np.frombuffer(
            " ".join([*pieces, ""]).encode("utf-16-le"), np.uint16
        )
        ends = np.flatnonzero(characters == ord(" "))
        symbols = self._alphabet[0][characters]
        symbols[ends - 1] = self._alphabet[1][characters[ends - 1]]
        merged = PairIndex(symbols, self._merges).merged()
        token_pos = np.flatnonzero(merged != SENTINEL)
        return arrays.to_list_array(
            merged[token_pos], np.append(0, token_pos.searchsorted(ends))
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = arrays.from_list_array(id_lists)
        valid = (ids >= 0) & (ids < len(self._spellings))
        if not valid.all():
            ids = ids[valid].astype(np.int32)
            offsets = arrays.lengths_to_offsets(valid)[offsets]
        tokens = arrays.to_list_array(self._spellings.take(ids).fill_null(b""), offsets)
        if not self._restores_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = to_python_list(pc.binary_join(tokens, b""))
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _validate_tokenizer_config(config: dict) -> None:
    """Reject configs for which the output would differ from the `tokenizers` library."""
    model = config["model"]
    flags = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
        or any(token[flag] for token in config["added_tokens"] for flag in flags)
        or any(
            token["normalized"] and config["normalizer"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


@lru_cache(maxsize=1)
def _get_codec(content: str) -> Codec:
    return Codec(content)
