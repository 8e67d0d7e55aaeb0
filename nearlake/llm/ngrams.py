"""Hashed character n-gram features, stored as a sparse binary matrix with one row per text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearlake.functions.batches import lengths_to_offsets
from nearlake.llm.texts import distinct

# A feature index and its row index within a slice of texts are packed into one 32-bit integer.
FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS

# Number of characters hashed at a time, regardless of text length.
WINDOW = 1 << 18

_BLOCK_CELLS = 1 << 22


@dataclass(frozen=True)
class Presence:
    """Sparse binary matrix of shape (`height`, `FEATURES`) in COO format, sorted by row."""

    height: int
    rows: np.ndarray
    features: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of nonzero entries in each row."""
        return np.diff(
            np.searchsorted(self.rows, np.arange(self.height + 1, dtype=np.uint32))
        )

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense matrix."""
        column_idx = np.full(FEATURES, len(columns), np.int32)
        column_idx[columns] = np.arange(len(columns))
        block = np.zeros((self.height, len(columns) + 1), np.float32)
        block.ravel()[
            self.rows * np.intp(block.shape[1]) + column_idx.take(self.features)
        ] = 1
        return block[:, :-1]

    def used(self) -> np.ndarray:
        """Return a boolean mask of the columns with at least one nonzero entry."""
        mask = np.zeros(FEATURES, bool)
        mask[self.features] = True
        return mask

    def times(self, columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Matrix-multiply the given columns by `weights`, which has one row per column."""
        product = np.zeros((self.height, *weights.shape[1:]))
        for block in _blocks(np.flatnonzero(self.used()[columns]), self.height):
            product += self.dense(columns[block]) @ weights[block]
        return product

    def overlaps(self, other: "Presence") -> np.ndarray:
        """Count the features that each row shares with each row of `other`."""
        shared_features = np.flatnonzero(self.used() & other.used())
        product = np.zeros((self.height, other.height))
        for columns in _blocks(shared_features, max(self.height, other.height)):
            product += self.dense(columns) @ other.dense(columns).T
        return product


def _blocks(columns: np.ndarray, height: int) -> list[np.ndarray]:
    return np.array_split(columns, 1 + len(columns) * height // _BLOCK_CELLS)


def ngram_presence(
    texts: pa.Array, orders: Sequence[int], within_words: bool = False
) -> Presence:
    """Hash the character n-grams of one size-bounded slice of texts.

    Each text is lowercased and padded with a space on both sides. If `within_words` is set,
    whitespace may only appear at the start or end of an n-gram.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    joined = "".join(padded)
    row_codes = np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS
    entries = np.empty(0, np.uint32)
    for start in range(0, len(joined), WINDOW):
        window = joined[start : start + WINDOW + max(orders) - 1]
        code_points = np.maximum(
            np.frombuffer(window.encode("utf-32-le"), "<u4"), ord(" ")
        )
        rows = np.repeat(
            row_codes, np.diff(np.clip(offsets - start, 0, len(code_points)))
        )
        chunks = [entries]
        hashes = np.ones(len(code_points), np.uint32)
        valid = np.ones(len(code_points), bool)
        for order in range(1, min(max(orders), len(code_points)) + 1):
            count = len(code_points) - order + 1
            hashes = (
                hashes[:count] * 0x01000193 + code_points[order - 1 :]
            ) * 0x9E3779B1
            hashes ^= hashes >> 15
            valid = valid[:count] & (rows[:count] == rows[order - 1 :])
            if within_words and order > 2:
                valid &= code_points[order - 2 : -1] != ord(" ")
            if order in orders:
                chunks.append((rows[:count] | hashes >> (32 - FEATURE_BITS))[valid])
        entries = distinct(np.concatenate(chunks))
    return Presence(len(padded), entries >> FEATURE_BITS, entries & (FEATURES - 1))
