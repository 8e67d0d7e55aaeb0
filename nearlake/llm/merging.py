"""Byte-pair encoding (BPE) merge loop, vectorized across words."""

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd

from nearlake.functions.batches import lengths_to_offsets, group_indices_by_value
from nearlake.llm.texts import concat_ranges

# Scanning is quadratic in word length, so longer words keep their merge ranks in a heap.
SHORT_WORD_BYTES = 256

# End-of-word sentinel that never merges.
_END = -1


class MergeTable:
    """BPE merge rules in rank order, each given as (left, right, merged) token IDs."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]):
        table = np.array(list(merges), np.int64).reshape(-1, 3)
        pairs = pd.Index(table[:, 0] << 32 | table[:, 1])
        is_last = ~pairs.duplicated(keep="last")
        self.pairs = pairs[is_last]
        self.merged = table[is_last, 2].astype(np.int32)
        self.no_merge = len(self.pairs)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each token pair's merge rank, or `no_merge` (the maximum) if it has no rule."""
        indices = self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(indices < 0, self.no_merge, indices)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to concatenated words of byte tokens. Return tokens and per-word counts."""
        tokens = symbols.copy()
        counts = lengths.copy()
        starts = lengths_to_offsets(lengths)[:-1]
        for words, subwords in self._merge_short_words(symbols, starts, lengths):
            tokens[starts[words, None] + np.arange(subwords.shape[1])] = subwords
            counts[words] = subwords.shape[1]
        for word in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            subwords = self._merge_long_word(symbols[starts[word] :][: lengths[word]])
            tokens[starts[word] :][: len(subwords)], counts[word] = subwords, len(
                subwords
            )
        return tokens[concat_ranges(starts, counts)], counts

    def _merge_short_words(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        """Yield word indices and their merged tokens, grouped by final token count.

        Each word has one row in `tokens` and one in `ranks`, which holds the merge rank of each
        token with its successor. Every iteration merges the lowest-ranked pair in each row and
        recomputes the two adjacent ranks. This shortens the rows by one, and words of the new
        length are then appended, so both arrays stay contiguous and need no padding.
        """
        words_by_length = {
            n: words
            for n, words in group_indices_by_value(lengths)
            if n <= SHORT_WORD_BYTES
        }
        max_length = max(words_by_length, default=0)
        words = np.empty(0, np.int64)
        tokens, ranks = np.empty((2, 0, max_length + 1), np.int32)
        for width in range(max_length, 0, -1):
            if (new_words := words_by_length.get(width)) is not None:
                new_tokens = np.full((len(new_words), width + 1), _END, np.int32)
                new_ranks = np.full_like(new_tokens, self.no_merge)
                new_tokens[:, :-1] = symbols[starts[new_words, None] + np.arange(width)]
                new_ranks[:, :-2] = self.ranks(new_tokens[:, :-2], new_tokens[:, 1:-1])
                words = np.concatenate([words, new_words])
                tokens = np.vstack([tokens, new_tokens])
                ranks = np.vstack([ranks, new_ranks])

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(words)), pos]
            can_merge = min_ranks < self.no_merge
            yield words[~can_merge], tokens[~can_merge, :-1]

            keep_mask = can_merge[:, None] & (np.arange(width + 1) != pos[:, None] + 1)
            tokens = tokens[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)
            words, pos, rows = words[can_merge], pos[can_merge], np.arange(len(tokens))
            tokens[rows, pos] = self.merged[min_ranks[can_merge]]
            # For the first token, pos - 1 wraps around to the end-of-word sentinel.
            for left in (pos - 1, pos):
                ranks[rows, left] = self.ranks(
                    tokens[rows, left], tokens[rows, left + 1]
                )

    def _merge_long_word(self, symbols: np.ndarray) -> list[int]:
        """Apply merges in the same order as `_merge_short_words`, in O(n log n) using a heap."""
        size = len(symbols)
        tokens = [*symbols.tolist(), _END]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        ranks = [
            *self.ranks(symbols[:-1], symbols[1:]).tolist(),
            self.no_merge,
            self.no_merge,
        ]
        heap = [
            rank * size + pos for pos, rank in enumerate(ranks) if rank < self.no_merge
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[right] = (
                int(self.merged[rank]),
                _END,
                self.no_merge,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos) if pos else (pos,):
                pair = tokens[left] << 32 | tokens[next_pos[left]]
                ranks[left] = (
                    self.pairs.get_loc(pair) if pair in self.pairs else self.no_merge
                )
                if ranks[left] < self.no_merge:
                    heapq.heappush(heap, ranks[left] * size + left)
        return [token for token in tokens if token != _END]
