"""Partitioning of a large nearest-neighbour join into tasks of bounded size and compute cost."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from nearlake.functions.batches import (
    list_parent_indices,
    lengths_to_offsets,
    to_lists,
    to_struct,
)

# A query takes four bytes per dimension, while a posting takes one.
_QUERY_WEIGHT = 4
_TYPICAL_QUERY_BYTES = 4096
# Slightly over half, because blocks end on cluster boundaries and a third block would require a
# third copy of the queries.
_LARGEST_STORED_BLOCK = 0.55


@dataclass(frozen=True)
class JoinLimits:
    """Per-task input limits. At 384 dimensions each side of a cell is about 50 MB."""

    broadcast_queries: int = 16_384
    broadcast_label_bytes: int = 32 << 20
    cell_queries: int = 32_768
    cell_candidates: int = 131_072
    cell_pairs: int = 1 << 31

    def for_queries_of(self, dimension: int, num_clusters: int) -> "JoinLimits":
        """Scale down the limits for queries with unusually many dimensions or probed clusters."""
        scale = min(1, _TYPICAL_QUERY_BYTES / (4 * dimension + 8 * num_clusters))
        return replace(
            self,
            broadcast_queries=math.ceil(scale * self.broadcast_queries),
            cell_queries=math.ceil(scale * self.cell_queries),
        )


@dataclass(frozen=True, eq=False)
class Grid:
    """Salted partitioning scheme for joining queries with candidates.

    Adjacent clusters are grouped into a *block*, so a query vector is shuffled once for all the
    clusters it probes there. A block is split into *slices* if it has too many candidates, and into
    *lanes* if it has too many queries or comparisons. Candidates are replicated to every lane of
    their slice and queries to every slice of their lane, so each pair lands in exactly one cell.
    """

    CELLS_PER_CORE = 2

    first_clusters: np.ndarray
    slices: np.ndarray
    lanes: np.ndarray

    @classmethod
    def plan(
        cls,
        queries_per_cluster: dict[int, int],
        candidates_per_cluster: dict[int, int],
        queries: int,
        parallelism: int,
        limits: JoinLimits,
        stored: bool = False,
    ) -> "Grid":
        """Plan a grid from per-cluster query and candidate counts.

        `stored` candidates are neither shuffled nor buffered in a cell, so their blocks can grow
        with the data. Each query is then replicated about twice, or more often while the total
        size of the copies stays within roughly that of the candidates.
        """
        clusters = np.array(sorted(queries_per_cluster) or [0])
        query_counts = np.array(
            [queries_per_cluster.get(cluster, 0) for cluster in clusters], np.float64
        )
        candidate_counts = np.array(
            [candidates_per_cluster.get(cluster, 0) for cluster in clusters], np.float64
        )
        capacity = limits.cell_candidates
        if stored:
            target_capacity = max(_QUERY_WEIGHT * queries, capacity)
            capacity = max(
                1, min(target_capacity, _LARGEST_STORED_BLOCK * candidate_counts.sum())
            )
        block_starts, current_size = [], math.inf
        for position, count in enumerate(candidate_counts):
            if current_size + count > capacity:
                block_starts.append(position)
                current_size = 0
            current_size += count

        block_pairs = np.add.reduceat(query_counts * candidate_counts, block_starts)
        block_queries = np.add.reduceat(query_counts, block_starts).clip(
            1, max(queries, 1)
        )
        block_sizes = np.add.reduceat(candidate_counts, block_starts).clip(min=1)
        num_cells = np.ceil(
            block_pairs / np.clip(block_pairs.sum() / parallelism, 1, limits.cell_pairs)
        )
        # For this number of cells, choose the shape that replicates the fewest bytes.
        optimal_slices = (
            np.sqrt(num_cells * block_sizes / (_QUERY_WEIGHT * block_queries))
            .round()
            .clip(max=num_cells)
        )
        num_slices = np.maximum(
            1 if stored else optimal_slices, np.ceil(block_sizes / capacity)
        )
        num_lanes = np.ceil(
            np.maximum(block_queries / limits.cell_queries, num_cells / num_slices)
        )
        return cls(
            clusters[block_starts],
            num_slices.astype(np.int64),
            num_lanes.astype(np.int64),
        )

    @property
    def cells(self) -> int:
        return int(self.slices @ self.lanes)

    def query_cells(self, clusters: pa.Array, salts: np.ndarray) -> pa.Array:
        """Return every target ``_cell`` of each query, with its ``_clusters`` in that block."""
        flat_clusters = clusters.flatten().to_numpy()
        query_block_keys = list_parent_indices(clusters) * len(
            self.slices
        ) + self._blocks(flat_clusters)
        unique_keys, lengths = np.unique(query_block_keys, return_counts=True)
        clusters_by_key = to_lists(
            flat_clusters[np.argsort(query_block_keys, kind="stable")], lengths
        )

        query_indices, blocks = np.divmod(unique_keys, len(self.slices))
        num_lanes = self.lanes[blocks]
        num_copies = self.slices[blocks]
        assignments = to_struct(
            _cell=_concat_ranges(
                self._first_cells(blocks) + salts[query_indices] % num_lanes,
                num_copies,
                num_lanes,
            ),
            _clusters=clusters_by_key.take(
                np.repeat(np.arange(len(unique_keys)), num_copies)
            ),
        )
        return to_lists(
            assignments,
            np.bincount(np.repeat(query_indices, num_copies), minlength=len(clusters)),
        )

    def candidate_cells(self, clusters: np.ndarray, salts: np.ndarray) -> pa.Array:
        """Return the cells that each candidate is replicated to."""
        blocks = self._blocks(clusters)
        num_lanes = self.lanes[blocks]
        start_cells = (
            self._first_cells(blocks) + salts % self.slices[blocks] * num_lanes
        )
        return to_lists(
            _concat_ranges(start_cells, num_lanes, np.ones_like(num_lanes)), num_lanes
        )

    def pair_cells(
        self, clusters: np.ndarray, query_salts: np.ndarray, candidate_salts: np.ndarray
    ) -> np.ndarray:
        """Return the single cell in which each query-candidate pair is joined."""
        blocks = self._blocks(clusters)
        num_lanes = self.lanes[blocks]
        cell_offsets = (
            candidate_salts % self.slices[blocks] * num_lanes + query_salts % num_lanes
        )
        return (self._first_cells(blocks) + cell_offsets).astype(np.int32)

    def _blocks(self, clusters: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_clusters[1:], clusters, side="right")

    def _first_cells(self, blocks: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(self.slices * self.lanes)[blocks]


def _concat_ranges(
    starts: np.ndarray, lengths: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Concatenate the integer ranges with the given starts, lengths and steps."""
    positions = np.arange(lengths.sum()) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    return (np.repeat(starts, lengths) + positions * np.repeat(steps, lengths)).astype(
        np.int32
    )
