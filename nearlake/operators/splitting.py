"""Split oversized clusters to bound the size of the posting list that a probe reads.

k-means targets subclusters of half the capacity but does not guarantee their size. Any that remain
too large are range-partitioned along one direction into slabs, which enforces the limit. A leaf of
``m`` vectors yields fewer than ``4 * ceil(m / capacity)`` pieces, and only duplicates of a single
vector can push a piece over capacity.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from nearlake.errors import require_positive
from nearlake.functions.batches import (
    apply_arrow_udf,
    lengths_to_offsets,
    group_indices_by_value,
    to_matrix,
)
from nearlake.functions.expressions import constant_at
from nearlake.functions.geometry import row_dots, normalize_rows
from nearlake.functions.vectors import is_usable, pack
from nearlake.models.centres import Centres
from nearlake.models.codebook import Codebook
from nearlake.operators.clustering import (
    require_broadcastable,
    seed_centres,
    run_kmeans,
    assign_slot,
    count_points_by_group,
    compute_cluster_stats,
    sample_points,
)
from nearlake.operators.ordering import running_total
from nearlake.runtime import materialize, broadcast_model, staged

_TOLERANCE = 0.0002
_MAX_PASSES = 10
_POSITION_STEPS = 2.0**40


def default_capacity(rows: int) -> int:
    return max(8, math.ceil(rows / 256))


@dataclass(frozen=True)
class Split:
    """The expanded `codebook` and each vector's ``cid``, ``was_split``, ``piece``, ``new_cid``."""

    pieces: DataFrame
    codebook: Codebook


@dataclass(frozen=True, eq=False)
class _Slabs:
    """A level that range-partitions each group along its direction, at its ascending `cuts`."""

    directions: np.ndarray
    cuts: Sequence[Sequence[int]]

    @property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets([len(group_cuts) + 1 for group_cuts in self.cuts])

    def positions(self, points: np.ndarray, groups: np.ndarray) -> np.ndarray:
        return (row_dots(points, self.directions[groups]) * _POSITION_STEPS).astype(
            np.int64
        )

    def assign(
        self, points: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = self.positions(points, groups)
        slots = self.offsets[groups]
        for group, rows in group_indices_by_value(groups):
            slots[rows] += np.searchsorted(
                self.cuts[group], positions[rows], side="right"
            )
        return slots, np.zeros(len(points))


def split_hot_clusters(
    vectors: DataFrame,
    codebook: Codebook,
    capacity: int | Callable[[int], int] = default_capacity,
    *,
    key: Sequence[str] = ("doc_id",),
    column: str = "embedding",
    seed: int = 0,
) -> Split:
    """Split each leaf that exceeds `capacity`, a vector count or a function of the total count."""
    valid_vectors = vectors.filter(is_usable(column, codebook.dimension))
    points = valid_vectors.select(
        *key, lit(0).alias("_group"), col(column).alias("_vector")
    )
    leaf_columns = {
        "_group": assign_slot(Centres.of_one_group(codebook.leaves)),
        "_vector": pack("_vector"),
    }
    with staged(points.withColumns(leaf_columns)) as points:
        leaf_counts = count_points_by_group(points, codebook.nlist)
        capacity = (
            capacity(int(leaf_counts.rows.sum())) if callable(capacity) else capacity
        )
        require_positive(capacity=capacity)
        is_hot = leaf_counts.rows > capacity
        was_split = constant_at(is_hot, "boolean", "_group")
        hot_points = points.filter(was_split)

        centres_per_leaf = np.where(is_hot, 2 * -(-leaf_counts.rows // capacity), 1)
        require_broadcastable(centres_per_leaf.sum())
        sample = sample_points(
            hot_points, leaf_counts.distinct, centres_per_leaf, seed
        ).distinct()
        centres = seed_centres(sample, centres_per_leaf, seed, fallback=codebook.leaves)
        centres, stats = run_kmeans(hot_points, centres, _TOLERANCE, _MAX_PASSES)
        slabs = _Slabs(centres.matrix, [()] * len(centres.matrix))
        if stats.members.max() > capacity:
            slabs = _cut_into_slabs(hot_points, centres, stats.members, capacity, seed)
            stats = compute_cluster_stats(
                hot_points, [centres, slabs], codebook.dimension
            )

        # Slots are ordered by old leaf, so numbering the used ones keeps each root contiguous.
        old_leaves = np.repeat(np.arange(codebook.nlist), centres_per_leaf).repeat(
            np.diff(slabs.offsets)
        )
        is_used = (stats.members > 0) | ~is_hot[old_leaves]
        new_cids = np.cumsum(is_used) - 1
        piece_ids = new_cids - np.searchsorted(old_leaves[is_used], old_leaves)
        assignments = points.withColumn("_slot", assign_slot(centres, slabs)).select(
            *key,
            constant_at(codebook.cids, "bigint", "_group").alias("cid"),
            was_split.alias("was_split"),
            constant_at(piece_ids, "int", "_slot").alias("piece"),
            constant_at(new_cids, "bigint", "_slot").alias("new_cid"),
        )
        assignments = materialize(assignments)

    leaves = (
        Centres.of_one_group(codebook.leaves[old_leaves])
        .moved_to(stats.totals)
        .matrix[is_used]
    )
    buckets = codebook.buckets[old_leaves[is_used]]
    new_codebook = Codebook(
        np.arange(len(leaves)), buckets, leaves, codebook.root_ids, codebook.roots
    )
    return Split(assignments, new_codebook)


def _cut_into_slabs(
    hot_points: DataFrame,
    centres: Centres,
    cluster_sizes: np.ndarray,
    capacity: int,
    seed: int,
) -> _Slabs:
    """Compute boundaries that limit each slab to `capacity` vectors, unless their positions tie."""
    oversized_counts = np.where(cluster_sizes > capacity, cluster_sizes, 0)
    slab_sizes = -(-cluster_sizes // (-(-cluster_sizes // capacity)).clip(min=1))
    with staged(
        hot_points.select(assign_slot(centres).alias("_group"), "_vector")
    ) as assigned:
        points = assigned.filter(constant_at(oversized_counts > 0, "boolean", "_group"))
        axes = _Slabs(_principal_directions(points, centres, seed), [])
        axes_bc = broadcast_model(axes)

        def project(vectors: pa.Array, groups: pa.Array) -> pa.Array:
            unit_vectors = normalize_rows(to_matrix(vectors))
            return pa.array(axes_bc.value.positions(unit_vectors, groups.to_numpy()))

        position = apply_arrow_udf(project, "bigint", "_vector", "_group").alias(
            "position"
        )
        position_counts = points.groupBy("_group", position).agg(
            count("*").alias("rows")
        )
        position_counts = running_total(
            position_counts, ["_group", "position"], "rows", "before"
        )

    row_offset = col("before") - constant_at(
        lengths_to_offsets(oversized_counts), "bigint", "_group"
    )
    slab_size = constant_at(slab_sizes, "bigint", "_group")
    spans_boundary = row_offset % slab_size + col("rows") > slab_size
    boundaries = position_counts.filter(
        spans_boundary | (row_offset % slab_size == 0)
    ).select("_group", "position", spans_boundary)
    cuts: list[set[int]] = [set() for _ in cluster_sizes]
    # This collects at most one boundary per slab. Duplicates that span one get their own slab.
    for group, start, needs_own_slab in boundaries.collect():
        cuts[group] |= {start, start + 1} if needs_own_slab else {start}
    return _Slabs(axes.directions, [sorted(group_cuts) for group_cuts in cuts])


def _principal_directions(points: DataFrame, centres: Centres, seed: int) -> np.ndarray:
    """Return the direction between two seed centres of each subcluster, jittered to break ties."""
    centre_counts = np.full(len(centres.matrix), 2)
    sample = sample_points(
        points,
        count_points_by_group(points, len(centre_counts)).distinct,
        8 * centre_counts,
        seed,
    ).distinct()
    centre_pairs = seed_centres(
        sample, centre_counts, seed, fallback=centres.matrix
    ).matrix
    jitter = normalize_rows(
        np.random.default_rng(seed).normal(size=centres.matrix.shape)
    )
    return normalize_rows(centre_pairs[::2] - centre_pairs[1::2]) + jitter / 100
