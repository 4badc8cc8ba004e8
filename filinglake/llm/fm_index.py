"""An FM-index (Ferragina and Manzini, 2000) over the passages of one shard.

Neither the text nor the suffix array is retained. The Burrows-Wheeler transform is stored as a
bit-packed wavelet tree, and matching statistics are computed by backward search (Ohlebusch et al.,
2010). Every step is vectorized across all query passages.
"""

import numpy as np

from filinglake.llm.arrays import run_offsets

_NO_OCCURRENCE = np.iinfo(np.int64).max
_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, with a running popcount every 64 bits.

    The nodes of each level are concatenated, zero branches first. Levels partition on the least
    significant bit first, so the symbols are in sorted order after the last level.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            ones = (symbols >> level & 1).astype(bool)
            bits = np.pad(ones, (0, 64 - len(ones) % 64))
            words = np.packbits(bits, bitorder="little").view(np.uint64)
            popcounts = np.bitwise_count(words)
            ones_before = np.cumsum(popcounts, dtype=np.int32) - popcounts
            self.levels.append((words, ones_before, len(ones) - np.count_nonzero(ones)))
            symbols = np.concatenate([symbols.compress(~ones), symbols.compress(ones)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each query, count all smaller symbols plus the equal symbols before its position."""
        for level, (words, ones_before, num_zeros) in enumerate(self.levels):
            word_idx = positions >> 6
            ones_in_word = np.bitwise_count(
                words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
            )
            rank1 = ones_before.take(word_idx) + ones_in_word
            rank0 = positions - rank1
            positions = rank0 + (symbols >> level & 1) * (rank1 + num_zeros - rank0)
        return positions


class FMIndex:
    """An index of passages that also tracks each substring's earliest occurrence in the corpus.

    `symbols` are positive integers, `offsets` split them into one or more passages, and `origins`
    give each symbol's corpus position. Origins are consecutive within a passage.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, origins: np.ndarray
    ) -> None:
        text = np.insert(symbols, offsets[1:], 0)
        suffix_array, self._shared = _build_suffix_array(text)
        self._largest = int(text.max())
        self._transform = WaveletTree(text[suffix_array - 1])
        self._all_rows = np.array([[0], [len(text)]], np.int32)
        self._origin = np.append(
            np.insert(origins, offsets[1:], _NO_OCCURRENCE)[suffix_array],
            _NO_OCCURRENCE,
        )
        self._enclosing = np.repeat(self._all_rows, len(text) + 1, axis=1)
        self._earliest = np.full(len(text) + 1, _NO_OCCURRENCE)
        for depth in range(1, int(self._shared.max()) + 1):
            self._describe_intervals(depth)

    def _describe_intervals(self, depth: int) -> None:
        """Record the bounds and earliest origin of each LCP interval with prefix length `depth`."""
        branches = np.flatnonzero(self._shared == depth)
        boundaries = np.flatnonzero(self._shared < depth)
        right_idx = np.searchsorted(boundaries, branches)
        self._enclosing[:, branches] = intervals = np.stack(
            [boundaries[right_idx - 1], boundaries[right_idx]]
        )
        intervals = intervals[:, run_offsets(right_idx)[:-1]]
        earliest = np.minimum.reduceat(self._origin, intervals.T.ravel())[::2]
        self._earliest[self._home(*intervals)] = earliest

    def _home(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return each interval's unique representative row: the end with the larger outer LCP."""
        return np.where(self._shared[start] >= self._shared[stop], start, stop - 1)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, origins: np.ndarray
    ) -> np.ndarray:
        """Return, for each query position, the length of the longest substring that starts there
        and also occurs at an earlier origin in an indexed passage.

        Passages are scanned right to left. A match is extended to the left while it still has an
        earlier occurrence; otherwise it is shortened on the right to its parent LCP interval.
        """
        statistics = np.zeros(len(symbols), np.int64)
        passage_start = offsets[:-1]
        position = offsets[1:] - 1
        length = np.zeros(len(passage_start), np.int64)
        intervals = np.repeat(
            self._all_rows.astype(np.int64), len(passage_start), axis=1
        )
        while len(active := np.flatnonzero(position >= passage_start)):
            passage_start = passage_start[active]
            position = position[active]
            length = length[active]
            intervals = intervals.take(active, axis=1)
            symbol = symbols[position].astype(np.int64)
            start, stop = extended = self._transform.sorted_rank(symbol, intervals)
            earliest = np.where(
                stop - start > 1,
                self._earliest[self._home(start, stop)],
                self._origin[start],
            )
            matched = (
                (start < stop)
                & (symbol <= self._largest)
                & (earliest < origins[position])
            )
            branch = np.where(
                self._shared[intervals[0]] >= self._shared[intervals[1]], *intervals
            )
            should_advance = matched | (length == 0)
            intervals = np.where(
                matched, extended, self._enclosing.take(branch, axis=1)
            )
            statistics[position] = length = np.where(
                matched, length + 1, self._shared[branch]
            )
            position = position - should_advance
        return statistics


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array, by prefix doubling, and its longest common prefix (LCP) array.

    Zeros terminate passages and compare as distinct, so the number of rounds depends only on the
    longest passage.
    """
    is_terminator = text == 0
    rank = np.where(
        is_terminator,
        np.cumsum(is_terminator),
        text + np.int64(np.count_nonzero(is_terminator)),
    )
    ranks = []
    while True:
        prefix_length = 1 << len(ranks)
        ranks.append(rank.astype(np.int32))
        keys = rank << 32
        keys[:-prefix_length] |= rank[prefix_length:]
        suffix_array = np.argsort(keys)
        keys = keys[suffix_array]
        rank[suffix_array] = np.cumsum(np.append(True, keys[1:] != keys[:-1]))
        if rank[suffix_array[-1]] == len(text):
            break
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))
