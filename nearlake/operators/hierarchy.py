"""Train two-level codebooks: first the roots, then the leaves under each root.

Samples are only used to initialize centres. Regardless of dataset size, both levels are fitted to
all vectors, and leaves are allocated using counts over all vectors.
"""

import math
import warnings
from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, xxhash64

from nearlake.errors import IndexCapacityWarning
from nearlake.functions.batches import lengths_to_offsets, to_lists
from nearlake.functions.geometry import nearest_centre
from nearlake.functions.vectors import DIMENSION
from nearlake.models.centres import Centres
from nearlake.models.codebook import MAX_LEAVES, Codebook, collect_roots
from nearlake.operators.assignment import assign_clusters
from nearlake.operators.clustering import (
    LEARNED_DECIMALS,
    SAMPLE_PER_CENTRE,
    GroupCounts,
    as_points,
    direction,
    deduplicate_by_direction,
    require_cluster_count,
    seed_centres,
    run_kmeans,
    assign_slot,
    count_points_by_group,
    compute_cluster_stats,
    sample_points,
)
from nearlake.runtime import cached, staged

# The standard index has a leaf for every 24 vectors, up to 4,096 leaves.
ROWS_PER_LEAF = 24
STANDARD_NLIST = 4096

_TOLERANCE = 0.015
_MAX_PASSES = 20


def standard_nlist(rows: int) -> int:
    return min(STANDARD_NLIST, math.ceil(rows / ROWS_PER_LEAF))


def balanced_nlist(rows: int) -> int:
    """Return a leaf count that balances the per-query costs of selecting and scanning clusters.

    Above about 268 million vectors, it is capped at `MAX_LEAVES` with an `IndexCapacityWarning`.
    """
    target_nlist = min(math.ceil(rows / ROWS_PER_LEAF), math.ceil(4 * math.sqrt(rows)))
    if target_nlist > MAX_LEAVES:
        message = f"{rows} vectors need {target_nlist} leaves but get {MAX_LEAVES}; index them in shards"
        warnings.warn(IndexCapacityWarning(message), stacklevel=2)
    return min(MAX_LEAVES, target_nlist)


def apportion_leaves(members: Sequence[int], nlist: int) -> np.ndarray:
    """Allocate one leaf per root and the rest by largest remainder, weighted by ``members - 1``."""
    weights = [int(count) - 1 for count in members]
    if not any(weights):
        weights = [1] * len(weights)
    remaining_leaves = int(nlist) - len(weights)
    total_weight = sum(weights)
    shares = [divmod(remaining_leaves * weight, total_weight) for weight in weights]
    leaf_counts = np.array([1 + quotient for quotient, _ in shares], np.int64)
    by_remainder = np.argsort([-remainder for _, remainder in shares], kind="stable")
    leaf_counts[by_remainder[: nlist - leaf_counts.sum()]] += 1
    return leaf_counts


def allocate_leaf_quotas(
    vectors: DataFrame,
    roots: DataFrame,
    nlist: int | None = None,
    *,
    column: str = "embedding",
) -> DataFrame:
    """Return ``members``, allocated ``leaves`` and the leaf ID range for each non-empty root."""
    root_ids, centres = collect_roots(roots)
    roots_as_leaves = Codebook(root_ids, root_ids, centres, root_ids, centres)
    assignments = assign_clusters(vectors.select(column), roots_as_leaves, column)
    root_sizes = assignments.groupBy("cid").count().toArrow().sort_by("cid")
    members = root_sizes["count"].to_numpy()
    target_nlist = standard_nlist(members.sum()) if nlist is None else nlist
    leaf_counts = apportion_leaves(members, max(len(members), target_nlist))
    quotas = {
        "root_id": root_sizes["cid"],
        "members": members,
        "leaves": leaf_counts,
        "cid_begin": lengths_to_offsets(leaf_counts)[:-1],
        "cid_end": lengths_to_offsets(leaf_counts)[1:],
    }
    return vectors.sparkSession.createDataFrame(pa.table(quotas))


def _count_distinct_members(points: DataFrame, roots: Centres) -> np.ndarray:
    """Count distinct directions per root across all `points`. Only hashes are shuffled."""
    assignments = points.select(
        assign_slot(roots).alias("slot"), xxhash64(direction()).alias("direction")
    )
    counts = assignments.groupBy("slot").agg(count_distinct("direction")).toArrow()
    members = np.zeros(len(roots.matrix), np.int64)
    members[counts[0].to_numpy()] = counts[1]
    return members


def train_codebooks(
    points: DataFrame,
    group_counts: GroupCounts,
    nlists: Sequence[int],
    dimension: int,
    seed: int = 0,
    through_roots: bool = False,
) -> list[Codebook]:
    """Train a codebook of `nlists[g]` leaves for each group of staged `points`, in shared passes.

    The root count is the square root of the leaf count. Leaves are allocated to roots by *distinct*
    vector count, since duplicates need only one leaf. With `through_roots`, a vector is compared
    only with its root's leaves, which is approximate but costs O(sqrt(nlist)) instead of O(nlist).
    """
    nlists = np.asarray(nlists)
    root_counts = np.ceil(np.sqrt(nlists)).astype(np.int64)
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    distinct_sample = deduplicate_by_direction(
        sample_points(points, group_counts.distinct, nlists, seed)
    )
    with cached(distinct_sample.coalesce(num_cores)) as sample:
        sample_sizes = np.minimum(group_counts.distinct, SAMPLE_PER_CENTRE * nlists)
        root_sample = sample_points(sample, sample_sizes, root_counts, seed + 1)
        roots = seed_centres(
            root_sample, root_counts, seed, np.ones((len(nlists), dimension))
        )
        roots, _ = run_kmeans(points, roots, _TOLERANCE, _MAX_PASSES)
        members = _count_distinct_members(points, roots)
        # Drop empty roots, but keep the first root of a group that has no vectors.
        members[roots.offsets[:-1]] += np.add.reduceat(members, roots.offsets[:-1]) == 0
        roots, members = roots.keeping(members > 0), members[members > 0]
        quotas = [
            apportion_leaves(members[begin:end], nlist)
            for (begin, end), nlist in zip(pairwise(roots.offsets), nlists)
        ]
        sample_by_root = sample.withColumn("_group", assign_slot(roots))
        leaves = seed_centres(
            sample_by_root, np.concatenate(quotas), seed, roots.matrix
        )

    leaf_offsets = leaves.offsets[:-1]
    parent_levels = [roots]
    if not through_roots:
        leaves, parent_levels = replace(leaves, counts=nlists), []
    leaves, stats = run_kmeans(points, leaves, _TOLERANCE, _MAX_PASSES, parent_levels)
    roots = roots.moved_to(np.add.reduceat(stats.totals, leaf_offsets))
    leaves = leaves.moved_to(stats.totals)
    return [
        _assemble_codebook(group_roots, group_leaves)
        for group_roots, group_leaves in zip(
            np.split(roots.matrix, roots.offsets[1:-1]),
            np.split(leaves.matrix, lengths_to_offsets(nlists)[1:-1]),
        )
    ]


def _assemble_codebook(roots: np.ndarray, leaves: np.ndarray) -> Codebook:
    """Assign each leaf to its nearest root, drop roots without leaves and renumber both from 0."""
    used_roots, buckets = np.unique(
        nearest_centre(leaves, roots)[0], return_inverse=True
    )
    order = np.argsort(buckets, kind="stable")
    return Codebook(
        np.arange(len(leaves)),
        buckets[order],
        leaves[order],
        np.arange(len(used_roots)),
        roots[used_roots],
    )


def build_hierarchy(
    vectors: DataFrame,
    nlist: int | None = None,
    *,
    column: str = "embedding",
    dimension: int = DIMENSION,
    seed: int = 0,
) -> DataFrame:
    """Train a codebook and return each leaf's centroid, size, and root centroid and cid range."""
    with staged(as_points(vectors, column, dimension)) as points:
        group_counts = count_points_by_group(points)
        nlist = standard_nlist(group_counts.rows[0]) if nlist is None else nlist
        require_cluster_count("nlist", nlist, group_counts.rows[0])
        (codebook,) = train_codebooks(points, group_counts, [nlist], dimension, seed)
        all_leaves = Centres(codebook.leaves, np.array([nlist]), LEARNED_DECIMALS)
        members = compute_cluster_stats(points, [all_leaves], dimension).members
    hierarchy = {
        "cid": codebook.cids,
        "root_id": codebook.buckets,
        "cid_begin": codebook.cid_offsets[codebook.owners],
        "cid_end": codebook.cid_offsets[codebook.owners + 1],
        "centroid": to_lists(codebook.leaves.astype(np.float32)),
        "root_centroid": to_lists(codebook.roots[codebook.owners].astype(np.float32)),
        "members": members,
    }
    return vectors.sparkSession.createDataFrame(pa.table(hierarchy))
