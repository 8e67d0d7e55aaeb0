"""Per-task scoring for the nearest-neighbour join; see `operators.neighbors`.

Pairs are first scored approximately with float32 matrix products. The few within the worst-case
error of a query's k-th best distance are then rescored in float64, so the result is exact.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearlake.functions.batches import (
    list_parent_indices,
    group_indices_by_value,
    slices,
    to_matrix,
    to_packed,
)
from nearlake.functions.geometry import (
    require_same_dimension,
    float32_distance_tolerance,
    round_distances,
    row_dots,
    row_norms,
    iter_tiles,
    normalize_rows,
)
from nearlake.functions.lvq import CODE_COLUMNS, dequantize

_INTERNAL_COLUMNS = ("_vector", "_clusters", "_cluster", "_cell", *CODE_COLUMNS)
_CANDIDATES_PER_SLICE = 4096
_PAIRS_PER_RESCORING = 256
_SLICES_PER_PRUNING = 64
_PENDING_PAIRS_PER_HIT = 4


def passthrough_columns(names: Iterable[str]) -> list[str]:
    """Return the query or candidate columns that pass through to the output."""
    return [name for name in names if name not in _INTERNAL_COLUMNS]


@dataclass(frozen=True, eq=False)
class QueryBatch:
    """The queries scored by one task. Only the fields are serialized; workers derive the rest.

    The ``_clusters`` column holds lists of cluster ids, or bitmaps over `cids` if it is set.
    """

    table: pa.Table
    cids: np.ndarray | None = None

    @cached_property
    def _vectors(self) -> np.ndarray:
        if self.table["_vector"].num_chunks == 1:
            return to_matrix(self.table["_vector"].chunk(0))
        return np.concatenate([to_matrix(batch["_vector"]) for batch in self._slices()])

    @cached_property
    def _norms(self) -> np.ndarray:
        norms = np.concatenate(
            [row_norms(to_matrix(batch["_vector"])) for batch in self._slices()]
        )
        return np.where(norms > 0, norms, 1)[:, None]

    def _slices(self) -> Iterator[pa.RecordBatch]:
        return slices(self.table.to_batches())

    def points(self, query_rows: np.ndarray) -> np.ndarray:
        """Return the L2-normalized float64 query vectors at `query_rows`."""
        return self._vectors[query_rows] / self._norms[query_rows]

    @cached_property
    def rough_points(self) -> np.ndarray:
        return np.divide(
            self._vectors, self._norms, out=np.empty(self._vectors.shape, np.float32)
        )

    @cached_property
    def _listed(self) -> dict[int, np.ndarray]:
        clusters = self.table["_clusters"].combine_chunks()
        query_rows = list_parent_indices(clusters)
        groups = group_indices_by_value(clusters.flatten().to_numpy())
        return {cluster: query_rows[positions] for cluster, positions in groups}

    @cached_property
    def _bytes(self) -> np.ndarray:
        """The bitmaps transposed to one column per query, so per-cluster reads are contiguous."""
        bitmaps = np.empty(((len(self.cids) + 7) // 8, self.table.num_rows), np.uint8)
        start = 0
        for batch in self._slices():
            bitmaps[:, start : start + batch.num_rows] = to_matrix(
                batch["_clusters"], "u1"
            ).T
            start += batch.num_rows
        return bitmaps

    @cached_property
    def wanted(self) -> np.ndarray:
        """The clusters probed by at least one query, in ascending order."""
        if self.cids is None:
            return np.array(list(self._listed), np.int64)
        return self.cids[
            np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(self._bytes, axis=1)))
        ]

    def askers(self, cluster: int) -> np.ndarray:
        """Return the row indices of the queries that probe `cluster`."""
        if self.cids is None:
            return self._listed.get(cluster, np.empty(0, np.int64))
        byte, bit = divmod(int(self.cids.searchsorted(cluster)), 8)
        return np.flatnonzero(self._bytes[byte] & (128 >> bit) > 0)


class _PairwiseDistances:
    """Computes distances between the queries and one slice of candidates."""

    def __init__(self, queries: QueryBatch, candidates: pa.RecordBatch):
        self.is_coded = "_vector" not in candidates.schema.names
        self.stored = candidates.select(CODE_COLUMNS if self.is_coded else ["_vector"])
        self.rough_vectors = self._decoded(self.stored, np.float32)
        require_same_dimension(queries.rough_points, self.rough_vectors)
        self.rough_baselines = _baselines(self.rough_vectors)
        self.queries = queries

    def _decoded(self, batch: pa.RecordBatch, dtype: type = np.float64) -> np.ndarray:
        if self.is_coded:
            return dequantize(*batch.columns, dtype)
        return normalize_rows(to_matrix(batch["_vector"])).astype(dtype, copy=False)

    def rough(self, query_rows: np.ndarray, candidate_slice: slice) -> np.ndarray:
        dots = (
            self.queries.rough_points[query_rows]
            @ self.rough_vectors[candidate_slice].T
        )
        return np.subtract(self.rough_baselines[candidate_slice], dots, out=dots)

    def exact(self, query_rows: np.ndarray, candidate_slice: slice) -> np.ndarray:
        vectors = self._decoded(self.stored[candidate_slice])
        return round_distances(
            _baselines(vectors) - self.queries.points(query_rows) @ vectors.T
        )

    def exact_at(
        self, query_rows: np.ndarray, candidate_rows: np.ndarray
    ) -> np.ndarray:
        unique_rows, inverse = np.unique(candidate_rows, return_inverse=True)
        vectors = self._decoded(self.stored.take(unique_rows))
        dots = np.empty(len(query_rows))
        for start in range(0, len(query_rows), _PAIRS_PER_RESCORING):
            chunk = slice(start, start + _PAIRS_PER_RESCORING)
            dots[chunk] = row_dots(
                self.queries.points(query_rows[chunk]), vectors[inverse[chunk]]
            )
        return round_distances(_baselines(vectors)[inverse] - dots)


def _baselines(vectors: np.ndarray) -> np.ndarray:
    # Half the squared distance from a unit query q to v is (1 + v.v) / 2 - q.v, which equals the
    # cosine distance when v is a unit vector.
    return (1 + row_dots(vectors, vectors)) / 2


class _TopKDistances:
    """Tracks the `k` smallest approximate distances seen for each query."""

    def __init__(self, queries: QueryBatch, k: int):
        num_queries, dimension = queries.rough_points.shape
        self.best = np.full((num_queries, k), np.inf, np.float32)
        # Decoding and baselines in float32 add less error than the dot product, so 2x covers both.
        self.k = k
        self.doubt = np.float32(2 * float32_distance_tolerance(dimension))

    def limits(self, query_rows: np.ndarray) -> np.ndarray:
        """Return each query's approximate distance threshold, above which pairs can be pruned."""
        return self.best[query_rows, -1] + self.doubt

    def pruned(
        self, hit_tables: Sequence[pa.Table], key_cols: Sequence[str]
    ) -> pa.Table:
        """Merge `hit_tables` and keep the pairs that can still be hits, at most `k` per query."""
        pairs = pa.concat_tables(hit_tables)
        pairs = pairs.filter(
            pairs["_rough"].to_numpy() <= self.limits(pairs["_row"].to_numpy())
        )
        query_rows = pairs["_row"].to_numpy()
        # Any number of near-duplicates can pass the approximate threshold, so rank them exactly.
        exceeds_k = np.bincount(query_rows)[query_rows] > self.k
        if exceeds_k.any():
            top_k = _top_k_per_query(pairs.filter(exceeds_k), key_cols, self.k)
            pairs = pa.concat_tables([pairs.filter(~exceeds_k), top_k])
        return pairs.combine_chunks()

    def admit(
        self, scorer: _PairwiseDistances, query_rows: np.ndarray, candidate_slice: slice
    ) -> tuple[np.ndarray, ...]:
        """Record a tile's possible hits; return each one's query, candidate and float32 distance."""
        k = self.k
        max_pairs = 3 * self.k * len(query_rows)
        approx = scorer.rough(query_rows, candidate_slice)
        can_improve = approx.min(axis=1) <= self.limits(query_rows)
        if not can_improve.all():
            query_rows = query_rows[can_improve]
            approx = approx[can_improve]
        keep_mask = approx <= self.limits(query_rows)[:, None]
        if np.count_nonzero(keep_mask) > max_pairs:
            keep_mask &= (
                approx <= np.partition(approx, k - 1, axis=1)[:, k - 1 : k] + self.doubt
            )
        if np.count_nonzero(keep_mask) > max_pairs:
            # Rescore near-ties exactly. Candidates are sorted by key, so the first k ties suffice.
            exact = scorer.exact(query_rows, candidate_slice)
            kth = np.partition(exact, k - 1, axis=1)[:, k - 1 : k]
            keep_mask &= (exact < kth) | (exact == kth) & (
                (exact == kth).cumsum(axis=1) <= k
            )
        row_idx, col_idx = np.divmod(np.flatnonzero(keep_mask), keep_mask.shape[1])
        self._record(query_rows[row_idx], approx[row_idx, col_idx])
        return (
            query_rows[row_idx],
            candidate_slice.start + col_idx,
            approx[row_idx, col_idx],
        )

    def _record(self, query_rows: np.ndarray, distances: np.ndarray) -> None:
        unique_rows, starts, counts = np.unique(
            query_rows, return_index=True, return_counts=True
        )
        merged = np.full(
            (len(unique_rows), self.k + counts.max(initial=0)), np.inf, np.float32
        )
        merged[:, : self.k] = self.best[unique_rows]
        row_idx = np.repeat(np.arange(len(unique_rows)), counts)
        merged[row_idx, self.k + np.arange(len(query_rows)) - starts[row_idx]] = (
            distances
        )
        self.best[unique_rows] = np.sort(merged, axis=1)[:, : self.k]


def _top_k_per_query(pairs: pa.Table, key_cols: Sequence[str], k: int) -> pa.Table:
    """Return each query's top `k` pairs by exact distance and key, with nulls first as in Spark."""
    sort_cols = [pairs["_row"], pairs["distance"]]
    sort_cols += [
        col for name in key_cols for col in (pairs[name].is_valid(), pairs[name])
    ]
    sort_table = pa.table(
        {str(i): col for i, col in enumerate(sort_cols)}
    ).combine_chunks()
    order = pc.sort_indices(
        sort_table, [(name, "ascending") for name in sort_table.column_names]
    )
    query_rows = pairs["_row"].take(order).to_numpy()
    return pairs.take(
        order.filter(
            np.arange(len(query_rows)) - query_rows.searchsorted(query_rows) < k
        )
    )


def _concat_in_batches(
    chunks: Iterable[tuple[np.ndarray, ...]], min_rows: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate `chunks` into batches of at least `min_rows` rows; the last may be smaller."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += len(chunk[0])
        if num_rows >= min_rows:
            batch = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            num_rows = 0
            yield batch
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _drop_excess_duplicates(
    batch: pa.RecordBatch, key_cols: Sequence[str], k: int
) -> pa.RecordBatch:
    """Sort `batch` by cluster and key, keeping at most `k` copies of each vector per cluster.

    Duplicate vectors tie on distance, so only the first `k` can be hits.
    """
    batch = batch.sort_by([(name, "ascending") for name in ("_cluster", *key_cols)])
    if "_vector" in batch.schema.names:
        vectors = to_matrix(batch["_vector"])
        vector_bytes, extra_cols = to_packed(vectors, vectors.dtype.str), ["_cluster"]
    else:
        vector_bytes, extra_cols = batch["code"], ["_cluster", "lo", "scale"]
    dedup_keys = [vector_bytes.dictionary_encode().indices.to_numpy()]
    dedup_keys += [batch[name].to_numpy() for name in extra_cols]
    order = np.lexsort(dedup_keys)
    is_excess = np.zeros(len(order), bool)
    current, lagged = order[k:], order[:-k]
    is_excess[current] = np.all(
        [col[current] == col[lagged] for col in dedup_keys], axis=0
    )
    return batch.filter(~is_excess) if is_excess.any() else batch


def top_k_hits(
    queries: QueryBatch,
    batches: Iterable[pa.RecordBatch],
    key_cols: Sequence[str],
    k: int,
) -> Iterator[pa.Table]:
    """Yield one table of each query's top `k` candidates in `batches`, or nothing if none match."""
    if len(queries.wanted) == 0:
        return
    top_k = _TopKDistances(queries, k)
    dimension = queries.rough_points.shape[1]
    hit_tables = []
    for batch in slices(batches, _CANDIDATES_PER_SLICE):
        batch = _drop_excess_duplicates(batch, key_cols, k)
        scorer = _PairwiseDistances(queries, batch)
        candidate_pairs = (
            top_k.admit(
                scorer, query_rows, slice(candidate_rows[0], candidate_rows[-1] + 1)
            )
            for cluster, candidate_rows in group_indices_by_value(
                batch["_cluster"].to_numpy()
            )
            for query_rows in iter_tiles(
                queries.askers(cluster), len(candidate_rows) + dimension
            )
        )
        for query_rows, candidate_rows, approx in _concat_in_batches(
            candidate_pairs, _PENDING_PAIRS_PER_HIT * top_k.best.size
        ):
            keep_mask = approx <= top_k.limits(query_rows)
            query_rows, candidate_rows, approx = (
                query_rows[keep_mask],
                candidate_rows[keep_mask],
                approx[keep_mask],
            )
            if len(query_rows) == 0:
                continue
            hits = {
                name: batch[name].take(candidate_rows)
                for name in passthrough_columns(batch.schema.names)
            }
            hits |= {
                "distance": scorer.exact_at(query_rows, candidate_rows),
                "_row": query_rows,
                "_rough": approx,
            }
            hit_tables.append(pa.table(hits))
            if (
                sum(map(len, hit_tables[1:])) > len(hit_tables[0])
                or len(hit_tables) > _SLICES_PER_PRUNING
            ):
                hit_tables = [top_k.pruned(hit_tables, key_cols)]
    if hit_tables:
        hits = top_k.pruned(hit_tables, key_cols)
        query_attrs = queries.table.select(
            passthrough_columns(queries.table.column_names)
        ).take(hits["_row"])
        hits = hits.drop_columns(["_row", "_rough"])
        yield pa.table(
            [*query_attrs.columns, *hits.columns],
            query_attrs.column_names + hits.column_names,
        )
