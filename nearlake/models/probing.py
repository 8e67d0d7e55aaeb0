"""Selection of the clusters to probe for each query."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from nearlake.errors import require_positive
from nearlake.functions.batches import group_indices_by_value
from nearlake.functions.geometry import rank_centres, round_distances, iter_tiles

# Fraction of the allowed recall loss allocated to the nprobe cap; the rest goes to the margin.
_CAP_MISS_FRACTION = 0.2


@dataclass(frozen=True)
class Probing:
    """Probe the `nprobe` nearest leaves, skipping those whose distance gap exceeds `margin`.

    A leaf's gap is its distance to the query minus that of the nearest leaf. The margin lets a
    query close to a single cluster stop early, while a query near many clusters probes them all
    (Chen et al., "SPANN", NeurIPS 2021). If the selected leaves hold fewer than `min_postings`
    postings, the probe count doubles until the minimum is met or every leaf is probed.
    """

    nprobe: int
    margin: float = math.inf
    min_postings: int = 0

    def __post_init__(self):
        require_positive(nprobe=self.nprobe)

    @classmethod
    def reaching(
        cls, target_recall: float, ranks: np.ndarray, gaps: np.ndarray
    ) -> "Probing":
        """Tune probing for `target_recall`, given hit ranks and gaps from `LeafMap.depths`."""
        miss_rate = 1 - target_recall
        return cls(
            int(
                np.quantile(ranks, 1 - miss_rate * _CAP_MISS_FRACTION, method="higher")
            ),
            float(
                np.quantile(
                    gaps, 1 - miss_rate * (1 - _CAP_MISS_FRACTION), method="higher"
                )
            ),
        )

    def counts(self, gaps: np.ndarray, posting_counts: np.ndarray) -> np.ndarray:
        """Return each query's probe count, given leaf gaps and sizes sorted nearest first."""
        probe_counts = np.count_nonzero(
            gaps[:, : self.nprobe] <= self.margin, axis=1
        ).clip(min=1)
        min_probes = (
            np.count_nonzero(posting_counts.cumsum(axis=1) < self.min_postings, axis=1)
            + 1
        )
        doublings = np.ceil(np.log2((min_probes / probe_counts).clip(min=1))).astype(
            np.int64
        )
        return np.minimum(probe_counts << doublings, gaps.shape[1])


@dataclass(frozen=True, eq=False)
class LeafMap:
    """Searchable leaves: ascending `cids`, normalized `centres` and per-leaf `postings` counts.

    A map can hold leaves from several indexes. Scope ``s`` then covers the positions from
    ``scopes[s]`` to ``scopes[s + 1]`` (exclusive), and `EVERYWHERE` selects all scopes.
    """

    EVERYWHERE = -1

    cids: np.ndarray
    centres: np.ndarray
    postings: np.ndarray
    scopes: np.ndarray

    def ranked(
        self, queries: np.ndarray, scopes: np.ndarray, limit: int | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each scope's query indices, leaf indices sorted by distance, and distance gaps."""
        for scope, rows in group_indices_by_value(scopes):
            begin, end = self.scopes[
                [0, -1] if scope == self.EVERYWHERE else [scope, scope + 1]
            ]
            order, distances = rank_centres(
                queries[rows], self.centres[begin:end], limit
            )
            yield rows, begin + order, round_distances(distances - distances[:, :1])

    def depths(
        self,
        queries: np.ndarray,
        scopes: np.ndarray,
        query_indices: np.ndarray,
        cids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf's 1-based rank and distance gap for each (query index, cid) pair."""
        leaf_indices = np.searchsorted(self.cids, cids)
        pairs_by_query = dict(group_indices_by_value(query_indices))
        ranks = np.empty(len(cids), np.int64)
        gaps = np.empty(len(cids))
        for tile in iter_tiles(np.unique(query_indices), len(self.cids)):
            for rows, orders, scope_gaps in self.ranked(queries[tile], scopes[tile]):
                for row, order, row_gaps in zip(tile[rows], orders, scope_gaps):
                    positions = (
                        order == leaf_indices[pairs_by_query[row], None]
                    ).argmax(axis=1)
                    ranks[pairs_by_query[row]], gaps[pairs_by_query[row]] = (
                        positions + 1,
                        row_gaps[positions],
                    )
        return ranks, gaps

    def probed(
        self, queries: np.ndarray, scopes: np.ndarray, probing: Probing
    ) -> list[np.ndarray]:
        """Return the cids to probe for each normalized query vector."""
        probed_cids = [np.empty(0, np.int64)] * len(queries)
        pending = np.arange(len(queries))
        # Few queries need more than nprobe leaves, so do the full sort only for those.
        for limit in (probing.nprobe + 1, None):
            next_pending = []
            for rows, order, gaps in self.ranked(
                queries[pending], scopes[pending], limit
            ):
                probe_counts = probing.counts(gaps, self.postings[order])
                for row, leaf_indices, probe_count in zip(
                    pending[rows], order, probe_counts
                ):
                    probed_cids[row] = self.cids[leaf_indices[:probe_count]]
                next_pending.extend(pending[rows[probe_counts > probing.nprobe]])
            pending = np.array(next_pending, np.int64)
        return probed_cids
