"""Partition-based pigeonhole filter for Jaccard similarity on shingle sets.

Similar sets differ in a bounded number of shingles. Hash all shingles into segments and assign each
segment of a set a level of 0, 1 or 2, so that the levels sum to more than that bound. Any similar
set must then differ by less than the level in some segment (Deng, Li, Wen and Feng, "An Efficient
Partition Based Method for Exact Set Similarity Joins", 2015). Level 1 matches the segment exactly;
level 2 also matches segments with one shingle added or removed, using one-deletion neighbourhoods.

Sets are sorted arrays of 64-bit shingle hashes. Each pair is matched in the size band of its
smaller set, and all sets in a band use the same segment boundaries.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from nearlake.errors import InvalidOptionError
from nearlake.functions.batches import lengths_to_offsets
from nearlake.llm.texts import distinct, python_values, mix64

_BAND_GROWTH = Fraction(7, 5)
# Using more segments than the minimum lets probes avoid long posting lists.
_SPARE_SEGMENTS = Fraction(1, 6)
# XOR mask that distinguishes one-deletion keys from full-segment keys.
_DELETED = np.uint64(0x9E3779B97F4A7C14)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's shingles of `shingle_size` words.

    A shorter text yields one shingle, and a blank text yields none. Words are split on ASCII
    whitespace, and only ASCII letters are lowercased.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    digests = map(xxhash.xxh3_64_intdigest, python_values(encoded.dictionary))
    vocabulary = np.fromiter(digests, np.uint64, len(encoded.dictionary))
    hashes = vocabulary[encoded.indices.to_numpy()]
    empty_hash = xxhash.xxh3_64_intdigest(b"")

    ngram_hashes = [hashes]
    for step in range(1, shingle_size):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1] * 3 + hashes[step:]))
    sets = []
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy()).tolist()
    for start, end in zip(offsets, offsets[1:]):
        width = min(shingle_size, end - start)
        count = 0 if hashes[start] == empty_hash else end - start - width + 1
        sets.append(distinct(ngram_hashes[width - 1][start : start + count]))
    return sets


class BandAssignment(NamedTuple):
    """A set's assignment to a size band, with bounds on its symmetric difference from matches."""

    band: int
    segments: int
    from_smaller: int
    from_any: int


class SegmentedSet(NamedTuple):
    """A set partitioned into one band's segments, with the signature and shingle count of each."""

    signatures: np.ndarray
    sizes: np.ndarray

    def neighbourhood(self, shingles: np.ndarray) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle removed."""
        return np.repeat(self.signatures, self.sizes) - (shingles << 1)


@lru_cache(maxsize=64)
def _segment_layout(band: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Return segment lower bounds and empty-segment signatures, whose bit 0 is the band parity."""
    indices = np.arange(segments, dtype=np.uint64)
    return (
        indices * (2**64 // segments),
        mix64(indices + (band + 1 << 40)) << 1 | band % 2,
    )


def split_into_segments(
    shingles: np.ndarray, assignment: BandAssignment
) -> SegmentedSet:
    lower_bounds, empty_signatures = _segment_layout(
        assignment.band, assignment.segments
    )
    sums = np.zeros(len(shingles) + 1, np.uint64)
    shingles.cumsum(out=sums[1:])
    offsets = np.full(assignment.segments + 1, len(shingles))
    offsets[:-1] = shingles.searchsorted(lower_bounds)
    sums = sums[offsets]
    return SegmentedSet(
        empty_signatures + (sums[1:] - sums[:-1] << 1), offsets[1:] - offsets[:-1]
    )


@dataclass(frozen=True)
class SignatureScheme:
    """Bands, segments and keys for sets of `words`-word shingles and a similarity `threshold`."""

    threshold: Fraction
    words: int

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.words < 1:
            raise InvalidOptionError(
                "the threshold must be above 0 and at most 1, and words at least 1"
            )

    def _max_difference(self, size: int, other_size: int) -> int:
        return math.floor(
            (size + other_size) * (1 - self.threshold) / (1 + self.threshold)
        )

    def _visit(
        self, band: int, band_max: int, size: int, max_match_size: int
    ) -> BandAssignment:
        min_segments = (
            self._max_difference(band_max, math.floor(band_max / self.threshold)) + 1
        )
        return BandAssignment(
            band,
            min_segments + math.ceil(min_segments * _SPARE_SEGMENTS),
            self._max_difference(size, min(size, band_max)),
            self._max_difference(size, max_match_size),
        )

    @lru_cache(maxsize=1 << 14)
    def visits(self, size: int) -> list[BandAssignment]:
        """Return a set's own band, followed by the next lower band if it can contain a match.

        An empty set has no band assignments.
        """
        band, prev_max, band_max = 0, 0, 1
        while band_max < size:
            band = band + 1
            prev_max = band_max
            band_max = math.ceil(band_max * max(_BAND_GROWTH, 1 / self.threshold))
        assignments = [
            self._visit(band, band_max, size, math.floor(size / self.threshold))
        ]
        if size * self.threshold <= prev_max:
            assignments.append(self._visit(band - 1, prev_max, size, prev_max))
        return assignments if size else []

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return a set's segment signatures across all of its assigned bands."""
        band_signatures = (
            split_into_segments(shingles, a).signatures
            for a in self.visits(len(shingles))
        )
        return np.concatenate([shingles[:0], *band_signatures])

    def must_share(self, size: int) -> list[int]:
        """Return the minimum number of signatures shared with a match, for even and odd bands."""
        by_parity = {a.band % 2: a.segments - a.from_any for a in self.visits(size)}
        return [by_parity.get(parity, 1) for parity in (0, 1)]

    def index_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return a set's index keys: the segment and one-deletion signatures for its own band."""
        segments = split_into_segments(shingles, self.visits(len(shingles))[0])
        return np.concatenate(
            [segments.signatures, segments.neighbourhood(shingles) ^ _DELETED]
        )

    def probe_keys(
        self, shingles: np.ndarray, shared: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the lowest-cost probe keys that find every similar set of equal or smaller size.

        `shared` holds the signatures shared with other sets, and `counts` how many sets have each.
        Level 1 costs the number of other sets in the posting list. Level 2 adds the same amount as
        an estimate for the neighbouring lists, plus one per extra key. Greedy selection is optimal.
        Segments with at most one shingle never get level 2, as they would match unrelated sets.
        """
        order = np.argsort(shared)
        keys = []
        for assignment in self.visits(len(shingles)):
            segments = split_into_segments(shingles, assignment)
            level1_costs = np.maximum(
                lookup_sorted(shared[order], counts[order], segments.signatures) - 1, 0
            )
            level2_costs = np.where(
                segments.sizes > 1, level1_costs + segments.sizes + 1, np.inf
            )
            costs = np.concatenate([level1_costs, level2_costs])
            selected = np.argsort(costs, kind="stable")[: assignment.from_smaller + 1]
            levels = np.bincount(
                selected % assignment.segments, minlength=assignment.segments
            )
            keys += [
                segments.signatures[levels > 0],
                segments.signatures[levels == 2] ^ _DELETED,
                segments.neighbourhood(shingles)[
                    np.repeat(levels == 2, segments.sizes)
                ],
            ]
        return np.concatenate(keys)

    def are_similar(self, overlap, size, other_size):
        """Check the Jaccard threshold in exact integer arithmetic. Accepts arrays or Columns."""
        union = size + other_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up each of `query_keys` in the sorted `keys` and return its value, or 0 if missing."""
    if len(keys) == 0:
        return np.zeros(len(query_keys), np.int64)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0).astype(np.int64)
