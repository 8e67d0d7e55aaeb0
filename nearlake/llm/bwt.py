"""Build and merge multi-string Burrows-Wheeler transforms (BWTs) to find repeated substrings.

Suffixes are only sorted within a shard. The global suffix order is an *interleave* of the shard
orders, refined using only the transforms (Holt and McMillan, "Merging of multi-string BWTs with
applications", 2014). This also yields the longest common prefix (LCP) of adjacent suffixes (Egidi
and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm", 2017). Those methods compare
one more symbol per pass; this implementation doubles the depth instead.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from nearlake.functions.batches import lengths_to_offsets
from nearlake.llm.texts import run_starts

# Three positions within a shard must fit in one 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_SYMBOLS = 1 << _POSITION_BITS

# A symbol is a byte value plus one. Each string ends with a terminator that is treated as unique.
_TERMINATOR = 0
_SYMBOL_BITS = 9
_FIRST_DEPTH = 5


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each suffix in a shard, in sorted order."""

    symbols: np.ndarray
    positions: np.ndarray


class MergedTransform(NamedTuple):
    """Global row indices across several transforms, in suffix order.

    `common` is the greatest tested prefix length at which each row matched the previous row.
    """

    interleave: np.ndarray
    common: np.ndarray


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(text)
    # The initial key packs five symbols in base 257, zero-padded after a terminator.
    padded = np.pad(text, (0, _FIRST_DEPTH))
    keys = np.zeros(size, np.int64)
    unterminated = np.ones(size, bool)
    for offset in range(_FIRST_DEPTH):
        unterminated &= padded[offset : offset + size] != _TERMINATOR
        keys = keys * 257 + padded[offset : offset + size] * unterminated

    suffix_array, ranks = np.empty((2, size), np.int64)
    tied = slots = np.arange(size)
    depth = _FIRST_DEPTH
    while len(tied):
        packed = np.sort(keys << _POSITION_BITS | tied)
        tied = suffix_array[slots] = packed & (MAX_SHARD_SYMBOLS - 1)
        is_group_start = run_starts(packed >> _POSITION_BITS) | ~unterminated[tied]
        ranks[tied] = np.maximum.accumulate(slots * is_group_start)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, slots = tied[still_tied], slots[still_tied]
        keys = ranks[tied] << _POSITION_BITS | ranks[tied + depth]
        depth *= 2
    return suffix_array


def transform(strings: Sequence[bytes]) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard of up to `MAX_SHARD_SYMBOLS` symbols, including terminators."""
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
    if len(text) > MAX_SHARD_SYMBOLS:
        raise ValueError(f"a shard has more than {MAX_SHARD_SYMBOLS} symbols")
    text[lengths_to_offsets([len(string) + 1 for string in strings])[1:] - 1] = (
        _TERMINATOR
    )
    positions = _sort_suffixes(text)
    return BurrowsWheelerTransform(text[positions - 1], positions)


def merge_shards(shards: Sequence[np.ndarray], depth: int) -> MergedTransform:
    """Merge per-shard BWTs, ordering rows by the first `depth` symbols of their suffixes.

    Rows whose suffixes match up to the current prefix length form a block. Each pass splits blocks
    by the block of the suffix that starts right after that prefix. These keys are already sorted
    within each shard, so the stable sort only has to merge one run per shard.
    """
    starts = lengths_to_offsets([len(symbols) for symbols in shards])
    # The inverse of the last-to-first mapping: the row of the suffix that is one symbol shorter.
    next_row = np.concatenate(
        [np.argsort(s, kind="stable") + start for s, start in zip(shards, starts)]
    )
    first_col = np.concatenate(shards)[next_row].astype(np.int64)
    terminator_rows = np.flatnonzero(first_col == _TERMINATOR)
    next_row[terminator_rows] = terminator_rows

    size, prefix_len = len(first_col), 1
    keys, jump = first_col + size, next_row
    keys[terminator_rows] = terminator_rows
    blocks = np.empty(size, np.int64)
    lcp = np.zeros(size, np.int32)
    # Each remaining bit of `depth` doubles the prefix length, and a set bit adds one more symbol.
    for bit in [*f"{depth:b}"[1:], None]:
        interleave = np.argsort(keys, kind="stable")
        is_block_start = run_starts(keys[interleave])
        np.maximum(lcp, ~is_block_start * np.int32(prefix_len), out=lcp)
        if bit is None or is_block_start.all():
            return MergedTransform(interleave, lcp)
        blocks[interleave] = np.cumsum(is_block_start) - 1
        keys = blocks * size + blocks[jump]
        jump = jump[jump]
        prefix_len = 2 * prefix_len
        if bit == "1":
            keys = keys << _SYMBOL_BITS | first_col[jump]
            jump = next_row[jump]
            prefix_len = prefix_len + 1


class Passages(NamedTuple):
    """Spans of overlapping substrings. Each array has three rows: string index, start and end.

    `distinct` covers one occurrence of every substring, so it can replace the full input in a
    later merge.
    """

    repeated: np.ndarray
    distinct: np.ndarray


def find_passages(
    strings: Sequence[bytes], counts: np.ndarray, length: int, num_shards: int
) -> Passages:
    """Find repeated substrings of `length` bytes, and one occurrence of each distinct substring.

    Merged rows that share a prefix of that length form an interval, which is repeated if its total
    weight is at least 2. Each row is weighted by its string's occurrence count in `counts`.

    Strings are partitioned round-robin, so similar adjacent strings go to different shards. This
    keeps common prefixes short within a shard, so it sorts quickly; the merge handles long ones.
    """
    shards = [
        range(i, len(strings), num_shards) for i in range(min(num_shards, len(strings)))
    ]
    transforms = [
        transform([strings[string_id] for string_id in shard]) for shard in shards
    ]
    interleave, lcp = merge_shards([shard.symbols for shard in transforms], length)

    string_ids = np.concatenate(shards)
    sizes = np.array([len(strings[string_id]) + 1 for string_id in string_ids])
    string_starts = lengths_to_offsets(sizes)
    in_bounds = (
        np.repeat(string_starts[1:] - 1, sizes) - np.arange(string_starts[-1]) >= length
    )

    def to_spans(positions: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(in_bounds), bool)
        mask[positions] = True
        start, end = (
            np.flatnonzero(np.diff(mask & in_bounds, prepend=False)).reshape(-1, 2).T
        )
        index = np.searchsorted(string_starts, start, "right") - 1
        offset = string_starts[index]
        return np.array(
            [string_ids[index], start - offset, end - offset + length - 1], np.int32
        )

    shard_starts = lengths_to_offsets([len(shard.symbols) for shard in transforms])
    positions = np.concatenate(
        [s.positions + start for s, start in zip(transforms, shard_starts)]
    )
    suffix_array = positions[interleave]
    intervals = np.flatnonzero(lcp < length)
    weights = np.add.reduceat(
        np.repeat(counts[string_ids], sizes)[suffix_array], intervals
    )
    repeated = suffix_array[np.repeat(weights > 1, np.diff(intervals, append=len(lcp)))]
    return Passages(to_spans(repeated), to_spans(suffix_array[intervals]))
