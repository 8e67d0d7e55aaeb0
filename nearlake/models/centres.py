"""Cluster centroids used during training, stored per tree level for many groups at once."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np

from nearlake.functions.batches import (
    SLICE_ROWS,
    lengths_to_offsets,
    group_indices_by_value,
)
from nearlake.functions.geometry import (
    DISTANCE_DECIMALS,
    nearest_centre,
    row_norms,
    normalize_rows,
)

# Points are assigned group by group, so a slice needs enough of them for every group.
GROUPED_SLICE_ROWS = 4096
_ROWS_PER_GROUP = 64


class Level(Protocol):
    """Partitions each group of points into clusters, whose ids are the next level's group ids."""

    @property
    def offsets(self) -> np.ndarray:
        """Cluster id offsets: group ``g`` spans ``offsets[g]`` to ``offsets[g + 1]``, exclusive."""

    def assign(
        self, points: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's cluster id and its distance to that cluster."""


@dataclass(frozen=True, eq=False)
class Centres:
    """A level of unit-norm centroids, with `counts[g]` consecutive rows of `matrix` per group."""

    matrix: np.ndarray
    counts: np.ndarray
    decimals: int = DISTANCE_DECIMALS

    @classmethod
    def of_one_group(cls, vectors: np.ndarray) -> "Centres":
        return cls(normalize_rows(vectors), np.array([len(vectors)]))

    @property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.counts)

    def assign(
        self, points: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = self.offsets
        cluster_ids = np.empty(len(points), np.int64)
        distances = np.empty(len(points))
        for group, rows in group_indices_by_value(groups):
            centroids = self.matrix[offsets[group] : offsets[group + 1]]
            nearest, distances[rows] = nearest_centre(
                points[rows], centroids, self.decimals
            )
            cluster_ids[rows] = offsets[group] + nearest
        return cluster_ids, distances

    def moved_to(self, cluster_sums: np.ndarray) -> "Centres":
        """Return centroids updated to their normalized cluster sums, unchanged for a zero sum."""
        matrix = np.where(
            row_norms(cluster_sums)[:, None] > 0,
            normalize_rows(cluster_sums),
            self.matrix,
        )
        return Centres(matrix, self.counts, self.decimals)

    def keeping(self, mask: np.ndarray) -> "Centres":
        """Return only the centroids selected by the boolean `mask`."""
        counts = np.diff(lengths_to_offsets(mask)[self.offsets])
        return Centres(self.matrix[mask], counts, self.decimals)


@dataclass(frozen=True, eq=False)
class Tree:
    """A cluster hierarchy in which each level subdivides the clusters of the previous level."""

    levels: Sequence[Level]

    @property
    def slice_rows(self) -> int:
        """Number of points to assign per slice. Large slices only help with many groups."""
        max_groups = max(len(level.offsets) - 1 for level in self.levels)
        return min(GROUPED_SLICE_ROWS, max(SLICE_ROWS, _ROWS_PER_GROUP * max_groups))

    def assign(
        self, points: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = np.zeros(len(points))
        for level in self.levels:
            groups, distances = level.assign(points, groups)
        return groups, distances
