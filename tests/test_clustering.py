"""Tests for centroid training, leaf apportionment, codebooks and hot cluster splitting."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from nearlake import storage
from nearlake.errors import InvalidOptionError, CheckFailed, ConvergenceWarning
from nearlake.models.centres import Centres
from nearlake.models.codebook import Codebook
from nearlake.operators import clustering, splitting
from nearlake.operators.hierarchy import build_hierarchy, apportion_leaves
from nearlake.sources.codebook_tables import write_centroids
from tests.brute_force import (
    assert_valid_split,
    group_vectors_by_cluster,
    distances,
    collect_rows,
    unit,
)
from tests.helpers import make_clustered_vectors, make_vector_df


def test_leaves_are_apportioned_by_largest_remainder():
    assert apportion_leaves([60, 30, 10], 9).tolist() == [5, 3, 1]
    assert apportion_leaves([5, 5, 5], 5).tolist() == [2, 2, 1]
    assert apportion_leaves([10**15, 10**15 + 1], 65_535).tolist() == [32_767, 32_768]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), min_size=1), st.data())
def test_leaf_counts_sum_to_nlist_and_do_not_exceed_cluster_sizes(sizes, data):
    nlist = data.draw(st.integers(len(sizes), sum(sizes)))
    leaf_counts = apportion_leaves(sizes, nlist)
    assert (
        leaf_counts.sum() == nlist
        and (1 <= leaf_counts).all()
        and (leaf_counts <= sizes).all()
    )


def test_training_depends_on_seed_but_not_partitioning(spark):
    vectors_df = make_vector_df(spark, make_clustered_vectors(6, 300, noise=0.8))

    def train(df, seed):
        return collect_rows(
            clustering.train_centroids(df, 5, dimension=16, seed=seed).select(
                "centroid"
            )
        )

    baseline = train(vectors_df.coalesce(1), 1)
    assert baseline == train(vectors_df.repartition(7), 1) and baseline != train(
        vectors_df, 2
    )


@pytest.mark.parametrize("k", [0, 7])
def test_training_rejects_out_of_range_k(spark, k):
    with pytest.raises(InvalidOptionError):
        clustering.train_centroids(
            make_vector_df(spark, make_clustered_vectors(2, 3)), k, dimension=16
        )


def test_shuffled_cluster_stats_match_brute_force(spark, monkeypatch):
    matrix = make_clustered_vectors(5, 40)
    monkeypatch.setattr(clustering, "_DIRECT_SUM_VALUES", 0)
    points = clustering.as_points(
        make_vector_df(spark, matrix).repartition(40), dimension=16
    )
    stats = clustering.compute_cluster_stats(
        points, [Centres.of_one_group(matrix[::25])], 16
    )
    labels = distances(matrix, matrix[::25]).argmin(axis=1)
    assert stats.members.tolist() == np.bincount(labels).tolist()
    assert np.allclose(
        stats.totals, [unit(matrix[labels == n]).sum(axis=0) for n in range(8)]
    )


def test_large_aggregation_uses_one_partition_per_core(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    map_batches = clustering.map_batches

    def record_partition_count(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return map_batches(df, *args)

    monkeypatch.setattr(clustering, "_DIRECT_SUM_VALUES", 0)
    monkeypatch.setattr(clustering, "map_batches", record_partition_count)
    matrix = make_clustered_vectors(5, 40)
    points = clustering.as_points(
        make_vector_df(spark, matrix).repartition(2 * cores), dimension=16
    )
    stats = clustering.compute_cluster_stats(
        points, [Centres(unit(matrix[::25]), np.array([4, 4]))], 16
    )
    assert partition_counts[0] == cores and stats.members.sum() == len(matrix)


def test_distributed_initialization_populates_most_clusters_for_large_k(spark):
    centroids_df = clustering.train_centroids(
        make_vector_df(spark, make_clustered_vectors(30, 60)), 600, dimension=16
    )
    sizes = [row.members for row in centroids_df.collect()]
    assert len(sizes) == 600 and sum(sizes) == 1800 and np.count_nonzero(sizes) >= 540


@pytest.mark.parametrize(
    "matrix, nlist, occupied",
    [
        (make_clustered_vectors(1, 50, noise=0), 9, 1),
        (make_clustered_vectors(4, 5), 1, 1),
        (make_clustered_vectors(4, 5), 20, 20),
        (
            np.vstack([make_clustered_vectors(1, 1), -make_clustered_vectors(1, 1)]),
            1,
            1,
        ),
        (
            np.vstack(
                [
                    make_clustered_vectors(1, 2000, noise=0),
                    make_clustered_vectors(20, 10, seed=1),
                ]
            ),
            20,
            20,
        ),
        (
            np.vstack(
                [
                    np.outer(range(1, 2001), make_clustered_vectors(1, 1)),
                    make_clustered_vectors(20, 10, seed=1),
                ]
            ),
            20,
            20,
        ),
    ],
    ids=[
        "all copies",
        "one leaf",
        "a leaf each",
        "opposites",
        "mostly copies",
        "rescaled copies",
    ],
)
def test_degenerate_input_produces_complete_codebook(spark, matrix, nlist, occupied):
    leaves = collect_rows(
        build_hierarchy(make_vector_df(spark, matrix), nlist, dimension=16)
    )
    assert len(leaves) == nlist and sum(leaf["members"] for leaf in leaves) == len(
        matrix
    )
    assert sum(leaf["members"] > 0 for leaf in leaves) == occupied
    assert np.allclose(np.linalg.norm([leaf["centroid"] for leaf in leaves], axis=1), 1)


def test_probing_all_roots_finds_nearest_leaf(odd, codebook):
    points = np.array(list(odd.usable("doc_vectors").values()))
    exact_labels = codebook.assign(points)[0]
    assert np.array_equal(codebook.assign(points, root_probes=6)[0], exact_labels)
    assert np.mean(codebook.assign(points, root_probes=2)[0] == exact_labels) > 0.95


def test_codebook_round_trip_preserves_fingerprint(codebook):
    restored = Codebook.from_stored(*codebook.to_stored())
    assert (
        restored.fingerprint == codebook.as_stored().fingerprint == codebook.fingerprint
    )
    assert (
        replace(codebook, leaves=codebook.leaves[::-1]).fingerprint
        != codebook.fingerprint
    )


def test_overlapping_leaf_ranges_are_rejected(table, folder):
    overlapping_root_id = when(col("cid") == 2**32 + 5, 3).otherwise(col("root_id"))
    leaves_df = table("leaf_centroids").withColumn("root_id", overlapping_root_id)
    with pytest.raises(CheckFailed, match="overlap"):
        Codebook.from_tables(leaves_df)
    with pytest.raises(CheckFailed, match=r"\[3, 4\] overlap"):
        write_centroids(table("root_centroids"), leaves_df, folder)
    assert not storage.exists(folder)


def _make_arc_vectors(count: int) -> np.ndarray:
    angles = np.linspace(0, 1, count) ** 6 * 3
    return np.float32(
        np.outer(np.cos(angles), np.eye(16)[0])
        + np.outer(np.sin(angles), np.eye(16)[1])
    )


@pytest.mark.parametrize(
    "matrix",
    [
        make_clustered_vectors(1, 900),
        np.vstack(
            [make_clustered_vectors(1, 300, noise=0), make_clustered_vectors(1, 600)]
        ),
        np.repeat(make_clustered_vectors(1, 60), 15, axis=0),
        np.vstack(
            [
                make_clustered_vectors(1, 800, noise=1e-6),
                make_clustered_vectors(100, 1, seed=3),
            ]
        ),
        _make_arc_vectors(900),
    ],
    ids=[
        "a ball",
        "copies in a ball",
        "many small groups",
        "a speck among outliers",
        "an arc",
    ],
)
def test_hot_cluster_is_split_to_capacity_for_any_distribution(spark, matrix):
    ids = np.array([5, 9])
    centroids = unit([matrix.mean(axis=0), -matrix.mean(axis=0)])
    two_leaf_codebook = Codebook(ids, ids, centroids, ids, centroids)
    result = splitting.split_hot_clusters(
        make_vector_df(spark, matrix), two_leaf_codebook, capacity=20
    )
    rows = collect_rows(result.pieces)
    vectors = dict(enumerate(matrix))
    assert_valid_split(rows, vectors, capacity=20)

    for row in rows:
        assert result.codebook.buckets[row["new_cid"]] == row["cid"]
    split_rows = [row for row in rows if row["was_split"]]
    for cid, members in group_vectors_by_cluster(
        split_rows, vectors, "new_cid"
    ).items():
        assert np.allclose(result.codebook.leaves[cid], unit(np.sum(members, axis=0)))


@pytest.mark.parametrize("nlist", [1025, 4097])
def test_large_hierarchy_converges(spark, nlist):
    points = unit(
        np.random.default_rng(nlist).normal(size=(3 * nlist, 16)).astype(np.float32)
    )
    hierarchy_df = build_hierarchy(make_vector_df(spark, points), nlist, dimension=16)
    leaves = collect_rows(hierarchy_df.orderBy("cid"))
    centroids = unit([leaf["centroid"] for leaf in leaves])
    labels = np.concatenate(
        [(batch @ centroids.T).argmax(axis=1) for batch in np.split(points, 3)]
    )
    sizes = np.bincount(labels, minlength=nlist)
    sums = np.zeros_like(centroids)
    assert [leaf["members"] for leaf in leaves] == sizes.tolist() and np.mean(
        sizes > 0
    ) >= 0.8
    np.add.at(sums, labels, points)
    cost, next_cost = (
        len(points) - x.sum() for x in (sums * centroids, np.linalg.norm(sums, axis=1))
    )
    assert next_cost >= 0.9 * cost
    roots = list({leaf["root_id"]: leaf["root_centroid"] for leaf in leaves}.values())
    assert distances(centroids, roots).argmin(axis=1).tolist() == [
        leaf["root_id"] for leaf in leaves
    ]


def test_training_warns_when_not_converged(spark):
    vectors_df = make_vector_df(spark, np.random.default_rng(0).normal(size=(3000, 16)))
    with pytest.warns(ConvergenceWarning, match="after 1 passes"):
        clustering.train_centroids(vectors_df, 4, dimension=16, max_passes=1)
