"""Vector-approximation file (VA-file) for exact top-k inner product search with few vector reads.

Each dimension is quantized into equal-frequency cells, and a vector is approximated by its cell
indices (Weber, Schek and Blott, 1998). The cells give lower and upper bounds on a vector's score.
With the negated score as distance, the score's upper bound gives the distance's lower bound.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from nearlake.functions.batches import lengths_to_offsets
from nearlake.llm.texts import run_starts

_PAIR_BATCH_SIZE = 1 << 20
# Far more than the relative rounding error of a sum of doubles; it only loosens the bounds.
_ROUNDING_TOLERANCE = 1e-10
_LONG = np.iinfo(np.int64)


class Hits(NamedTuple):
    """Parallel arrays of query indices, vector ids and scores, plus the number of vectors read."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    reads: int

    @classmethod
    def joined(cls, parts: Iterable["Hits"]) -> "Hits":
        *columns, reads = zip(*parts)
        return cls(*map(np.concatenate, columns), sum(reads))

    def best(self, k: int) -> "Hits":
        """Return the top `k` hits per query, sorted by query and then by rank."""
        order = np.lexsort((self.ids, -self.scores, self.queries))
        top_idx = order[_positions_in_runs(self.queries[order]) < k]
        return Hits(
            self.queries[top_idx], self.ids[top_idx], self.scores[top_idx], self.reads
        )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products. Integer results are exact and saturate on int64 overflow."""
    products = np.einsum("ij,ij->i", left, right)
    if products.dtype == np.int64:
        float_products = np.einsum("ij,ij->i", left, right, dtype=float)
        overflowed = np.abs(float_products - products) > 2.0**62
        products[overflowed] = np.where(
            float_products[overflowed] > 0, _LONG.max, -_LONG.max
        )
    return products


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(np.where(run_starts(values), indices, 0))


class ApproximationFile(NamedTuple):
    """One page of vectors, sorted by id.

    `cells` holds a one-byte cell index per component. `low` and `high` hold the minimum and maximum
    of each cell in each dimension. `earlier_copies` counts the duplicates preceding each vector.
    """

    ids: np.ndarray
    cells: np.ndarray
    low: np.ndarray
    high: np.ndarray
    earlier_copies: np.ndarray
    vectors: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, bits: int
    ) -> "ApproximationFile":
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        cells = np.empty(vectors.shape, np.uint8)
        low, high = np.empty((2, vectors.shape[1], 1 << bits))
        for dimension, values in enumerate(vectors.T):
            sorted_values = np.sort(values)
            boundaries = sorted_values[
                np.arange(1 << bits) * len(sorted_values) >> bits
            ]
            cells[:, dimension] = np.searchsorted(boundaries, values, "right") - 1
            low[dimension] = boundaries
            high[dimension] = sorted_values[
                np.append(np.searchsorted(sorted_values, boundaries[1:]), 0) - 1
            ]

        row_bytes = vectors.view(f"V{vectors.strides[0]}").ravel()
        group_ids = np.unique(row_bytes, return_inverse=True)[1]
        group_order = np.argsort(group_ids, kind="stable")
        earlier_copies = np.empty(len(ids), np.int32)
        earlier_copies[group_order] = _positions_in_runs(group_ids[group_order])
        return cls(ids, cells, low, high, earlier_copies, vectors)

    def search(
        self,
        queries: np.ndarray,
        k: int,
        exclude_ids: np.ndarray | None = None,
        min_scores: np.ndarray | None = None,
    ) -> Hits:
        """Return the top `k` vectors per query, excluding that query's id in `exclude_ids`.

        Vectors whose upper bound is below the query's `min_scores` entry are pruned without a read.
        """
        min_scores = (
            np.full(len(queries), -np.inf) if min_scores is None else min_scores
        )
        num_dims = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :num_dims], [(0, 0), (0, max(0, num_dims - queries.shape[1]))]
        )
        # Skip duplicates that lose the tie to at least k earlier copies other than the query itself.
        rows = np.flatnonzero(
            self.earlier_copies <= k + _positions_in_runs(self.ids).max()
        )
        low, high = (
            bounds[np.arange(num_dims), self.cells[rows]]
            for bounds in (self.low, self.high)
        )
        midpoints = (high + low) / 2
        radii = (high - low) / 2 + _ROUNDING_TOLERANCE * (abs(low) + abs(high))

        results = []
        batch_size = max(1, _PAIR_BATCH_SIZE // len(rows))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            estimates = batch.astype(float) @ midpoints.T
            errors = abs(batch.astype(float)) @ radii.T
            if exclude_ids is not None:
                estimates[
                    exclude_ids[start : start + batch_size, None] == self.ids[rows]
                ] = -np.inf
            query_idx, col_idx, upper_bounds = self._scan(
                estimates, errors, min_scores[start : start + batch_size], k
            )
            hits = self._refine(batch, query_idx, rows[col_idx], upper_bounds, k)
            results.append(hits._replace(queries=hits.queries + start))
        return Hits.joined(results)

    def _scan(
        self, estimates: np.ndarray, errors: np.ndarray, min_scores: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return the query index, column index and score upper bound of each top-k candidate.

        Candidates are sorted by query, then by descending upper bound.
        """
        if np.isneginf(min_scores).any():
            kth = max(0, estimates.shape[1] - k)
            min_scores = np.maximum(
                min_scores, np.partition(estimates - errors, kth, axis=1)[:, kth]
            )
        max_scores = estimates + errors
        query_idx, col_idx = np.nonzero(
            (max_scores >= min_scores[:, None]) & (max_scores > -np.inf)
        )
        upper_bounds = max_scores[query_idx, col_idx]
        upper_bounds = (
            np.floor(upper_bounds) if self.vectors.dtype == np.int64 else upper_bounds
        )
        order = np.lexsort((-upper_bounds, query_idx))
        return [query_idx[order], col_idx[order], upper_bounds[order]]

    def _refine(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        vector_idx: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> Hits:
        """Score candidates exactly, `k` at a time, until no upper bound beats a query's kth hit."""
        offsets = lengths_to_offsets(np.bincount(query_idx, minlength=len(queries)))
        cursors, ends = offsets[:-1].copy(), offsets[1:]
        scores = np.zeros(len(query_idx), self.vectors.dtype)
        finished = [np.empty(0, np.int64)]
        best, active = finished[0], cursors < ends
        while active.any():
            window = cursors[active, None] + np.arange(k)
            batch = window[window < ends[active, None]]
            cursors[active] = np.minimum(cursors + k, ends)[active]
            for chunk in np.array_split(
                batch, 1 + batch.size * queries.shape[1] // _PAIR_BATCH_SIZE
            ):
                scores[chunk] = _inner_products(
                    queries[query_idx[chunk]], self.vectors[vector_idx[chunk]]
                )

            best = np.concatenate([best, batch])
            best = best[np.lexsort((vector_idx[best], -scores[best], query_idx[best]))]
            ranks = _positions_in_runs(query_idx[best])
            best, kth = best[ranks < k], best[ranks == k - 1]
            kth = kth[cursors[query_idx[kth]] < ends[query_idx[kth]]]
            next_idx = cursors[query_idx[kth]]
            wins_tie = (upper_bounds[next_idx] == scores[kth]) & (
                vector_idx[next_idx] < vector_idx[kth]
            )
            active = np.zeros(len(queries), bool)
            active[query_idx[kth]] = (upper_bounds[next_idx] > scores[kth]) | wins_tie
            finished.append(best[~active[query_idx[best]]])
            best = best[active[query_idx[best]]]
        hits = np.concatenate(finished)
        return Hits(
            query_idx[hits],
            self.ids[vector_idx[hits]],
            scores[hits],
            int((cursors - offsets[:-1]).sum()),
        )


def search_pages(
    pages: Iterable[ApproximationFile],
    queries: np.ndarray,
    k: int,
    exclude_ids: np.ndarray | None = None,
) -> Hits:
    """Run `ApproximationFile.search` over one or more pages, loading one page at a time.

    Each query's kth score so far is its pruning threshold for the next page, which reduces reads.
    """
    best = []
    min_scores = np.full(len(queries), -np.inf)
    for page in pages:
        hits = Hits.joined(
            [*best, page.search(queries, k, exclude_ids, min_scores)]
        ).best(k)
        best = [hits]
        is_kth = _positions_in_runs(hits.queries) == k - 1
        # A large integer may round up when cast to double, which would wrongly prune a tied score.
        min_scores[hits.queries[is_kth]] = np.nextafter(
            hits.scores[is_kth].astype(float), -np.inf
        )
    return best[0]
