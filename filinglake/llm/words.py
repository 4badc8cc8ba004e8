"""Split texts on ASCII whitespace, which is how most operators define words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from filinglake.llm.arrays import from_binary_array, concat_ranges, to_binary_array

SPACE = 0x20
WHITE_SPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    `data` holds every word followed by one space, so any span of words is a single slice. Word i
    is `data[starts[i]:starts[i + 1] - 1]`, and text t has the words `bounds[t]:bounds[t + 1]`.
    `source_ends` holds each word's end offset in the original texts joined by a one-byte separator.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    source_ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. Null texts yield no words."""
        raw, offsets = from_binary_array(texts)
        raw = np.insert(raw, offsets[1:], SPACE)
        raw[raw - np.uint8(0x09) <= 0x0D - 0x09] = SPACE
        in_word = raw != SPACE
        ends = np.flatnonzero(in_word[:-1] > in_word[1:]) + 1
        in_word[ends] = True
        data = raw[in_word]
        starts = np.append(0, np.flatnonzero(data == SPACE) + 1)
        return cls(
            data, starts, np.searchsorted(ends, offsets + np.arange(len(offsets))), ends
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words (bytes with a trailing space) and each word's index in them."""
        encoded = to_binary_array(self.data, self.starts).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `size`-word n-gram in a text, and the count per text."""
        ngram_counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], ngram_counts), ngram_counts

    def phrases(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> list[bytes]:
        """Return the given non-empty word spans, each joined by single spaces."""
        data = self.data.tobytes()
        spans = zip(
            self.starts[start_indices].tolist(),
            (self.starts[stop_indices] - 1).tolist(),
        )
        return [data[start:end] for start, end in spans]


def hash_strings(strings: list[bytes], seed: int = 0) -> np.ndarray:
    """Return the XXH64 hash of each byte string."""
    digest = xxhash.xxh64_intdigest
    return np.array([digest(string, seed) for string in strings], np.uint64)


def to_python_list(strings: pa.Array) -> list:
    """Convert an Arrow string or binary array to a list, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()
