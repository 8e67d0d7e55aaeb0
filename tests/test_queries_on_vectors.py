"""Check the output invariants of built-in jobs that train models or return approximate results."""

import math
from collections import Counter

import numpy as np
import pytest

from nearlake.queries import clusters, indexes, quality, searches
from nearlake.queries.clusters_sql import NEAREST_LEAVES
from nearlake.queries.vectors_sql import LVQ8_CODES
from tests.brute_force import (
    assert_duplicates_share_cluster,
    assert_rows_equal,
    assert_valid_clustering,
    assert_valid_split,
    check_hits,
    group_vectors_by_cluster,
    distances,
    group_rows,
    select_fields,
    collect_rows,
    nearest_centroid_agreement,
    unit,
)


def _valid_vector_matrix(tables) -> np.ndarray:
    return np.array(list(tables.usable("doc_vectors").values()))


def _kmeans_step(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    assignments = distances(points, centroids).argmin(axis=1)
    sums = [points[assignments == i].sum(axis=0) for i in range(len(centroids))]
    return unit(
        [total if total.any() else centroid for total, centroid in zip(sums, centroids)]
    )


def _assert_converged(
    points: np.ndarray, rows: list[dict], occupied: float, gain: float
) -> None:
    centroids = np.array([row["centroid"] for row in rows])
    dists = 1 - points @ unit(centroids).T
    cluster_sizes = np.bincount(dists.argmin(axis=1), minlength=len(rows))
    assert [row["cid"] for row in rows] == list(range(len(rows)))
    assert np.allclose(np.linalg.norm(centroids, axis=1), 1, atol=1e-3)
    assert [row["members"] for row in rows] == list(cluster_sizes)
    assert np.mean(cluster_sizes > 0) >= occupied
    updated_dists = 1 - points @ _kmeans_step(points, centroids).T
    assert updated_dists.min(axis=1).mean() >= (1 - gain) * dists.min(axis=1).mean()


def test_train_centroids(spark, tables):
    points = _valid_vector_matrix(tables)
    rows = collect_rows(clusters.train_centroids(spark, tables.folder).orderBy("cid"))
    assert len(rows) == min(32, len(points))
    _assert_converged(points, rows, occupied=0.9, gain=0.02)
    total_distance = sum(row["members"] * (row["mean_distance"] or 0) for row in rows)
    dists = distances(points, [row["centroid"] for row in rows])
    assert total_distance == pytest.approx(dists.min(axis=1).sum(), rel=1e-4)


def test_refine_centroids(spark, tables):
    points = _valid_vector_matrix(tables)
    roots = tables.rows("root_centroids")
    centroids = unit([root["centroid"] for root in roots])
    for _ in range(10):
        centroids = _kmeans_step(points, centroids)
    dists = distances(points, centroids)

    def build_expected(root_index, root):
        member_dists = dists[dists.argmin(axis=1) == root_index, root_index]
        return {
            "root_id": root["root_id"],
            "centroid": centroids[root_index],
            "members": len(member_dists),
            "mean_distance": member_dists.mean() if len(member_dists) else None,
            "moved": distances(root["centroid"], centroids[root_index]),
        }

    result = clusters.refine_centroids(spark, tables.folder)
    assert_rows_equal(result, map(build_expected, range(len(roots)), roots), "root_id")


def test_build_hierarchy(spark, tables):
    points = _valid_vector_matrix(tables)
    rows = collect_rows(clusters.build_hierarchy(spark, tables.folder).orderBy("cid"))
    assert len(rows) == min(4096, math.ceil(len(points) / 24))
    _assert_converged(points, rows, occupied=0.8, gain=0.1)

    roots = group_rows(rows, "root_id")
    max_roots = math.ceil(math.sqrt(len(rows)))
    assert (
        list(roots) == list(range(len(roots)))
        and max_roots / 2 <= len(roots) <= max_roots
    )
    for leaves in roots.values():
        for leaf in leaves:
            assert [row["cid"] for row in leaves] == list(
                range(leaf["cid_begin"], leaf["cid_end"])
            )
    root_centroids = [leaves[0]["root_centroid"] for leaves in roots.values()]
    assert np.allclose(np.linalg.norm(root_centroids, axis=1), 1, atol=1e-3)
    assignments = distances([row["centroid"] for row in rows], root_centroids).argmin(
        axis=1
    )
    assert list(assignments) == [row["root_id"] for row in rows]


@pytest.mark.parametrize("job", [indexes.create_index, indexes.retrain_index])
def test_trained_postings(spark, tables, job):
    postings_df = job(spark, tables.folder)
    assert_rows_equal(
        postings_df.drop("cid", "cid_bucket"), tables.sql(LVQ8_CODES), "doc_id"
    )
    assert_valid_clustering(collect_rows(postings_df), tables.usable("doc_vectors"))


def test_audit_index_passes_on_new_index(spark, tables):
    report = collect_rows(indexes.audit_index(spark, tables.folder))
    assert len(report) == 7 and all(row["passed"] for row in report)
    counts = {row["checked"] for row in report if row["check_name"] != "altered_file"}
    assert counts == {len(tables.usable("doc_vectors"))}


def test_index_per_edition(spark, tables):
    postings_df = indexes.index_per_edition(spark, tables.folder)
    vectors = tables.usable("doc_vectors")
    assert_rows_equal(
        postings_df.drop("edition", "nlist", "cid"), tables.sql(LVQ8_CODES), "doc_id"
    )
    doc_editions = {row["doc_id"]: row["edition"] for row in tables.rows("doc_vectors")}
    edition_postings = group_rows(collect_rows(postings_df), "edition").values()
    for rows in edition_postings:
        assert_duplicates_share_cluster(rows, vectors)
        for row in rows:
            assert doc_editions[row["doc_id"]] == row["edition"]
            assert (
                0 <= row["cid"] < row["nlist"] == min(4096, math.ceil(len(rows) / 24))
            )
    clusterings = [group_vectors_by_cluster(rows, vectors) for rows in edition_postings]
    assert sum(map(len, clusterings)) >= 0.8 * sum(
        rows[0]["nlist"] for rows in edition_postings
    )
    assert nearest_centroid_agreement(clusterings) >= 0.8


def test_postings_stats(spark, tables):
    stats_df = indexes.postings_stats(spark, tables.folder)
    expected = tables.sql(
        f"""SELECT cid_bucket, min(cid) AS min_cid, max(cid) AS max_cid,
            count(DISTINCT cid) AS clusters, count(*) AS postings
        FROM ({NEAREST_LEAVES}) GROUP BY ALL"""
    )
    assert_rows_equal(stats_df.drop("files", "bytes"), expected, "cid_bucket")
    assert all(row["bytes"] > row["files"] > 0 for row in collect_rows(stats_df))


def test_distance_quantiles(spark, tables):
    rows_by_edition = group_rows(
        tables.sql(
            f"SELECT edition, distance FROM ({NEAREST_LEAVES}) JOIN doc_vectors USING (doc_id)"
        ),
        "edition",
    )
    report = collect_rows(clusters.distance_quantiles(spark, tables.folder))
    assert sorted(row["edition"] for row in report) == sorted(rows_by_edition)
    for row in report:
        dists = np.sort(
            [record["distance"] for record in rows_by_edition[row["edition"]]]
        )
        assert row["vectors"] == len(dists)
        for percentile in (50, 90, 99):
            ranks = np.flatnonzero(dists == row[f"p{percentile}"]) + 1
            assert (
                np.abs(ranks - percentile / 100 * len(dists)).min()
                <= 0.005 * len(dists) + 1
            )


def test_split_hot_clusters(spark, tables):
    split_df = clusters.split_hot_clusters(spark, tables.folder)
    vectors = tables.usable("doc_vectors")
    leaf_assignments = [
        select_fields(row, "doc_id cid") for row in tables.sql(NEAREST_LEAVES)
    ]
    assert_rows_equal(split_df.select("doc_id", "cid"), leaf_assignments, "doc_id")
    assert_valid_split(
        collect_rows(split_df), vectors, max(8, math.ceil(len(vectors) / 256))
    )


def test_vector_search(spark, tables):
    hits = collect_rows(searches.vector_search(spark, tables.folder))
    queries = tables.usable("query_vectors")
    vectors = tables.usable("doc_vectors")
    assert np.mean(check_hits(hits, queries, vectors, "query_id doc_id")) >= 0.9
    for hit in hits:
        document = tables.documents.get(hit["doc_id"], {"title": None, "url": None})
        assert select_fields(hit, "title url") == select_fields(document, "title url")


def test_related_documents(spark, tables):
    hits = collect_rows(searches.related_documents(spark, tables.folder))
    vectors = tables.usable("doc_vectors")
    assert (
        np.mean(
            check_hits(hits, vectors, vectors, "doc_id neighbor_id", skip_self=True)
        )
        >= 0.9
    )


def test_index_any_vectors(spark, tables):
    hits = collect_rows(searches.index_any_vectors(spark, tables.folder))
    vectors = tables.usable("embeddings", 64)
    assert np.mean(check_hits(hits, vectors, vectors, "vec_id hit_id", k=5)) >= 0.9
    assert {(hit["dimension"], hit["ntotal"]) for hit in hits} == {(64, len(vectors))}


def test_search_edition_indexes(spark, tables):
    hits = collect_rows(searches.search_edition_indexes(spark, tables.folder))
    doc_editions = {row["doc_id"]: row["edition"] for row in tables.rows("doc_vectors")}
    query_editions = {
        row["query_id"]: row["edition"] for row in tables.rows("query_vectors")
    }
    assert all(hit["edition"] == doc_editions[hit["doc_id"]] for hit in hits)

    matches_by_scope = {True: [], False: []}
    for edition in set(query_editions.values()):
        edition_hits = [
            hit for hit in hits if query_editions[hit["query_id"]] == edition
        ]
        queries = {
            q: v
            for q, v in tables.usable("query_vectors").items()
            if query_editions[q] == edition
        }
        candidates = {
            d: v
            for d, v in tables.usable("doc_vectors").items()
            if edition in (None, doc_editions[d])
        }
        assert candidates or not edition_hits
        matches_by_scope[edition is None] += (
            check_hits(edition_hits, queries, candidates, "query_id doc_id")
            if candidates
            else []
        )
    assert all(
        np.mean(matches) >= 0.9 for matches in matches_by_scope.values() if matches
    )


def test_sweep_nlist_recommends_cheapest_index_per_recall_target(spark, tables):
    rows = collect_rows(quality.sweep_nlist(spark, tables.folder))
    assert len(Counter(row["nlist"] for row in rows)) >= 3
    for target, trials in group_rows(rows, "target_percent").items():
        assert len(trials) == len({row["nlist"] for row in rows})
        (recommended,) = (row for row in trials if row["recommended"])
        for row in trials:
            assert row["recall"] >= target / 100 and 1 <= row["nprobe"] <= row["nlist"]
            assert (
                row["comparisons"] >= recommended["comparisons"]
                and row["index_bytes"] > 0
            )
