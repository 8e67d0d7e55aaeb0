"""Spherical k-means (Dhillon and Modha, 2001) that trains multiple groups in shared passes.

The functions operate on *points*: rows with a zero-based integer ``_group`` and a packed
``_vector``. Centres are initialized from a sample of a few dozen distinct vectors per centre, then
fitted to all points. Each pass broadcasts the centres and shuffles only per-cluster sums, so the
points themselves are never shuffled and cluster skew adds no cost.
"""

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, count, lit, pmod, xxhash64

from nearlake.errors import (
    InvalidOptionError,
    ConvergenceWarning,
    BroadcastTooLargeError,
)
from nearlake.functions.batches import (
    SLICE_ROWS,
    apply_arrow_udf,
    map_batches,
    lengths_to_offsets,
    slices,
    to_lists,
    to_matrix,
    to_packed,
)
from nearlake.functions.expressions import constant_at, hash_fraction
from nearlake.functions.geometry import (
    scatter_add_rows,
    round_distances,
    row_dots,
    row_norms,
    normalize_rows,
)
from nearlake.functions.vectors import DIMENSION, is_usable, pack
from nearlake.models.centres import Centres, Level, Tree
from nearlake.models.codebook import MAX_LEAVES, collect_roots
from nearlake.runtime import broadcast_model, ship_library, staged

SAMPLE_PER_CENTRE = 40
# Distances to learned centres use the highest precision that floating-point noise allows.
LEARNED_DECIMALS = 9

# With the sample rate above, a seeding task holds about 10,000 vectors at most.
_CENTRES_PER_TASK = 256
_SEEDING_ITERATIONS = 12
_DIRECTION_DECIMALS = 4
_TASKS_PER_CORE = 2
_PARTITIONS_PER_TASK = 32
# Up to this many partial-sum values are collected directly to the driver, avoiding a shuffle.
_DIRECT_SUM_VALUES = 1 << 23
_SUMS_SCHEMA = "slot bigint, sums binary"


@dataclass(frozen=True)
class GroupCounts:
    """Row count and approximate distinct vector count for each group."""

    rows: np.ndarray
    distinct: np.ndarray


@dataclass(frozen=True)
class ClusterStats:
    """Member count, sum of distances and sum of unit vectors for each cluster slot."""

    members: np.ndarray
    distances: np.ndarray
    totals: np.ndarray

    @property
    def mean_distances(self) -> pa.Array:
        return pa.array(
            self.distances / self.members.clip(min=1), mask=self.members == 0
        )

    @property
    def possible_gain(self) -> float:
        """Relative reduction in total distance from moving each centre to its cluster mean."""
        current_cost = self.distances.sum()
        updated_cost = self.members.sum() - row_norms(self.totals).sum()
        return (current_cost - updated_cost) / current_cost if current_cost > 0 else 0.0


def as_points(
    vectors: DataFrame, column: str = "embedding", dimension: int = DIMENSION
) -> DataFrame:
    """Convert the valid vectors to points in a single group."""
    valid_vectors = vectors.filter(is_usable(column, dimension))
    return valid_vectors.select(lit(0).alias("_group"), pack(column).alias("_vector"))


def approx_distinct_vectors() -> Column:
    """Return an approximate distinct vector count, accurate enough to set a sampling rate."""
    return approx_count_distinct("_vector", rsd=0.1).alias("distinct")


def count_points_by_group(points: DataFrame, num_groups: int = 1) -> GroupCounts:
    counts = np.zeros((2, num_groups), np.int64)
    by_group = points.groupBy("_group").agg(count("*"), approx_distinct_vectors())
    for group, row_count, approx_distinct in by_group.collect():
        counts[:, group] = row_count, min(row_count, approx_distinct)
    return GroupCounts(*counts)


def require_cluster_count(name: str, clusters: int, rows: int) -> None:
    if not 1 <= clusters <= rows:
        raise InvalidOptionError(
            f"{name} is {clusters} but must lie between 1 and the {rows} rows"
        )
    require_broadcastable(clusters)


def require_broadcastable(centres: int) -> None:
    if centres > MAX_LEAVES:
        raise BroadcastTooLargeError(
            f"{centres} centres are more than the {MAX_LEAVES} that tasks can share"
        )


def assign_slot(*levels: Level) -> Column:
    """Assign each point to a cluster slot by traversing `levels`, starting from its group."""
    tree = broadcast_model(Tree(levels))

    def assign(vectors: pa.Array, groups: pa.Array) -> pa.Array:
        slots, _ = tree.value.assign(
            normalize_rows(to_matrix(vectors)), groups.to_numpy()
        )
        return pa.array(slots.astype(np.int32))

    return apply_arrow_udf(
        assign, "int", "_vector", "_group", slice_rows=Tree(levels).slice_rows
    )


def sample_points(
    points: DataFrame, distinct_counts: np.ndarray, centres: np.ndarray, seed: int
) -> DataFrame:
    """Sample enough distinct vectors from each group to seed its `centres`.

    Sampling hashes the vector, so duplicates are kept or dropped together and can be deduplicated.
    """
    rates = SAMPLE_PER_CENTRE * centres / distinct_counts.clip(min=1)
    is_sampled = hash_fraction(seed, "_vector") < constant_at(rates, "double", "_group")
    return points.filter(is_sampled).select("_group", "_vector")


def direction() -> Column:
    """Return each point's unit vector, rounded so vectors differing only in magnitude are equal."""

    def round_direction(vectors: pa.Array) -> pa.Array:
        return to_packed(
            normalize_rows(to_matrix(vectors)).round(_DIRECTION_DECIMALS) + 0.0
        )

    return apply_arrow_udf(round_direction, "binary", "_vector")


def deduplicate_by_direction(sample: DataFrame) -> DataFrame:
    """Replace each vector with its `direction` and drop duplicate points."""
    return sample.withColumn("_vector", direction()).distinct()


def seed_centres(
    sample: DataFrame, counts: np.ndarray, seed: int, fallback: np.ndarray
) -> Centres:
    """Initialize centres from `sample_points` output. Groups with many centres use multiple tasks.

    A centre with no sampled vector is initialized to its group's row of `fallback`.
    """
    offsets = lengths_to_offsets(counts)
    task_counts = -(-counts // _CENTRES_PER_TASK)

    def fit(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        group, task = (part.as_py() for part in key)
        slots = np.arange(offsets[group] + task, offsets[group + 1], task_counts[group])
        vectors = normalize_rows(to_matrix(rows.sort_by("_draw")["_vector"])).astype(
            np.float32
        )
        return pa.table(
            {"slot": slots, "centre": to_packed(_fit_sample(vectors, len(slots)))}
        )

    ship_library()
    fitted = (
        sample.withColumn("_draw", xxhash64(lit(f"order {seed}"), "_vector"))
        .withColumn(
            "_task", pmod("_draw", constant_at(task_counts, "bigint", "_group"))
        )
        .groupBy("_group", "_task")
        .applyInArrow(fit, "slot bigint, centre binary")
        .toArrow()
    )
    matrix = np.repeat(fallback, counts, axis=0)
    if fitted.num_rows:
        matrix[fitted["slot"].to_numpy()] = to_matrix(fitted["centre"])
    return Centres(normalize_rows(matrix), counts, LEARNED_DECIMALS)


def _fit_sample(vectors: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm on randomly ordered unit vectors, using the first `k` as seeds.

    Random initialization follows the data density, which produces the balanced clusters an index
    needs; k-means++ would leave a dense region with a single centre.
    """
    centres = vectors[np.arange(k) % len(vectors)]
    previous_labels = None
    for _ in range(_SEEDING_ITERATIONS):
        similarities = vectors @ centres.T
        labels = similarities.argmax(axis=1)
        if np.array_equal(labels, previous_labels):
            break
        vector_sums = (labels == np.arange(k)[:, None]).astype(np.float32) @ vectors
        empty_clusters = np.flatnonzero(~vector_sums.any(axis=1))
        furthest_indices = np.argsort(similarities.max(axis=1), kind="stable")
        vector_sums[empty_clusters] = vectors[
            np.resize(furthest_indices, len(empty_clusters))
        ]
        centres = normalize_rows(vector_sums).astype(np.float32)
        previous_labels = labels
    return centres


def compute_cluster_stats(
    points: DataFrame, levels: Sequence[Level], dimension: int
) -> ClusterStats:
    """Assign `points` through `levels` and aggregate statistics by slot in a single pass."""
    tree = broadcast_model(Tree(levels))
    shape = int(levels[-1].offsets[-1]), 2 + dimension

    def sum_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in slices(batches, tree.value.slice_rows):
            vectors = normalize_rows(to_matrix(batch["_vector"]))
            slots, distances = tree.value.assign(vectors, batch["_group"].to_numpy())
            scatter_add_rows(
                sums, slots, np.column_stack([np.ones(len(slots)), distances, vectors])
            )
        yield from _iter_nonempty_slot_batches(sums)

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _iter_nonempty_slot_batches(_merge_partial_sums(batches, shape))

    # Each task emits a partial sum per slot, so coalesce large tables into fewer tasks.
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    num_partitions = points.rdd.getNumPartitions()
    target_tasks = _TASKS_PER_CORE * num_cores
    if (
        len(levels[0].offsets) > 2
        and target_tasks * shape[0] * shape[1] > _DIRECT_SUM_VALUES
    ):
        # With multiple groups, each point is compared with few centres, so the sums dominate cost.
        target_tasks = num_cores
    num_tasks = max(
        1, min(num_partitions, target_tasks), num_partitions // _PARTITIONS_PER_TASK
    )
    coalesced = points.select("_group", "_vector").coalesce(num_tasks)
    partial_sums = map_batches(coalesced, sum_points, _SUMS_SCHEMA)
    if num_tasks * shape[0] * shape[1] > _DIRECT_SUM_VALUES:
        partial_sums = map_batches(
            partial_sums.repartition("slot"), merge_sums, _SUMS_SCHEMA
        )
    sums = _merge_partial_sums(partial_sums.toArrow().to_batches(), shape)
    return ClusterStats(sums[:, 0].astype(np.int64), sums[:, 1], sums[:, 2:])


def _iter_nonempty_slot_batches(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    nonempty_slots = np.flatnonzero(sums[:, 0])
    for start in range(0, len(nonempty_slots), SLICE_ROWS):
        slots = nonempty_slots[start : start + SLICE_ROWS]
        yield pa.record_batch({"slot": slots, "sums": to_packed(sums[slots], "<f8")})


def _merge_partial_sums(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int]
) -> np.ndarray:
    sums = np.zeros(shape)
    for batch in slices(batches):
        scatter_add_rows(
            sums, batch["slot"].to_numpy(), to_matrix(batch["sums"], "<f8")
        )
    return sums


def run_kmeans(
    points: DataFrame,
    centres: Centres,
    tolerance: float,
    max_passes: int,
    parent_levels: Sequence[Level] = (),
) -> tuple[Centres, ClusterStats]:
    """Update `centres` until the next relative reduction in total distance is at most `tolerance`.

    Returns the centres and their statistics, and emits `ConvergenceWarning` if they do not converge
    within `max_passes`. `parent_levels` maps the points' groups to the groups of `centres`.
    """
    dimension = centres.matrix.shape[1]
    stats = compute_cluster_stats(points, [*parent_levels, centres], dimension)
    for _ in range(max_passes - 1):
        if stats.possible_gain <= tolerance:
            break
        centres = centres.moved_to(stats.totals)
        stats = compute_cluster_stats(points, [*parent_levels, centres], dimension)
    if stats.possible_gain > tolerance:
        detail = (
            f"another would still lower the mean distance by {stats.possible_gain:.2%}"
        )
        warnings.warn(
            ConvergenceWarning(f"training stopped after {max_passes} passes; {detail}"),
            stacklevel=2,
        )
    return centres, stats


def train_centroids(
    vectors: DataFrame,
    k: int,
    *,
    column: str = "embedding",
    dimension: int = DIMENSION,
    seed: int = 0,
    tolerance: float = 0.002,
    max_passes: int = 50,
    allow_fewer: bool = False,
) -> DataFrame:
    """Train `k` centres on the valid vectors and return ``cid, centroid, members, mean_distance``.

    The result depends on the vectors and `seed`, not on row order or partitioning. With
    `allow_fewer`, a table with fewer than `k` vectors gets one centre per vector.
    """
    with staged(as_points(vectors, column, dimension)) as points:
        group_counts = count_points_by_group(points)
        centre_counts = (
            np.minimum(group_counts.rows, k) if allow_fewer else np.array([k])
        )
        require_cluster_count("k", centre_counts[0], group_counts.rows[0])
        sample = deduplicate_by_direction(
            sample_points(points, group_counts.distinct, centre_counts, seed)
        )
        initial_centres = seed_centres(
            sample, centre_counts, seed, np.ones((1, dimension))
        )
        centres, stats = run_kmeans(points, initial_centres, tolerance, max_passes)
    result_columns = {
        "cid": np.arange(centre_counts[0]),
        "centroid": to_lists(centres.matrix.astype(np.float32)),
        "members": stats.members,
        "mean_distance": stats.mean_distances,
    }
    return vectors.sparkSession.createDataFrame(pa.table(result_columns))


def refine_centroids(
    vectors: DataFrame,
    roots: DataFrame,
    iterations: int = 10,
    *,
    column: str = "embedding",
) -> DataFrame:
    """Refine stored roots on `vectors` for `iterations` k-means steps, or until they stop changing.

    Returns ``root_id, centroid, members, mean_distance`` and the distance each root has ``moved``.
    """
    root_ids, stored_centres = collect_roots(roots)
    centres = Centres.of_one_group(stored_centres)
    dimension = stored_centres.shape[1]
    with staged(as_points(vectors, column, dimension)) as points:
        stats = compute_cluster_stats(points, [centres], dimension)
        for _ in range(iterations):
            updated = centres.moved_to(stats.totals)
            if np.array_equal(updated.matrix, centres.matrix):
                break
            centres, stats = updated, compute_cluster_stats(
                points, [updated], dimension
            )
    result_columns = {
        "root_id": root_ids,
        "centroid": to_lists(centres.matrix),
        "members": stats.members,
        "mean_distance": stats.mean_distances,
        "moved": round_distances(1 - row_dots(stored_centres, centres.matrix)),
    }
    return vectors.sparkSession.createDataFrame(pa.table(result_columns))
