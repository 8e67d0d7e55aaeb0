"""Check the nearest-neighbour join and its geometry functions against brute force."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearlake.errors import InvalidOptionError
from nearlake.functions.batches import to_lists, to_packed
from nearlake.functions.geometry import nearest_centre, rank_centres
from nearlake.functions.scoring import QueryBatch, top_k_hits
from nearlake.models.grid import Grid, JoinLimits
from nearlake.models.probing import Probing
from nearlake.operators.search import exact_search, search_index
from nearlake.plans.indexing import index_with_codebook
from nearlake.queries.searches_sql import PROBED_HITS, EXACT_HITS, ADAPTIVE_PROBE_HITS
from tests.brute_force import (
    assert_rows_equal,
    distances,
    group_rows,
    top_k_nearest,
    unit,
)
from tests.helpers import get_query_plan, make_clustered_vectors

# Small enough to split the edge-case tables (the `odd` fixture) into many blocks, slices and lanes.
SMALL_JOIN_LIMITS = JoinLimits(broadcast_queries=3, cell_queries=16, cell_candidates=70)

# Covers well-separated vectors, vectors too close for single precision, and exact duplicates.
NOISE = st.sampled_from([1.0, 1e-2, 1e-3, 1e-5, 0.0])
HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, max_examples=40, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(NOISE, st.integers(1, 200), st.integers(0, 1000))
def test_nearest_centroids_match_brute_force(noise, num_points, seed):
    centroids = unit(make_clustered_vectors(4, 30, noise=noise, seed=seed))
    points = unit(make_clustered_vectors(num_points, 1, seed=seed + 1))
    expected_order = np.argsort(distances(points, centroids), axis=1, kind="stable")
    assert np.array_equal(nearest_centre(points, centroids)[0], expected_order[:, 0])
    assert np.array_equal(
        rank_centres(points, centroids, 40)[0], expected_order[:, :40]
    )


@HYPOTHESIS_SETTINGS
@given(NOISE, st.integers(1, 12), st.sampled_from([7, 600]), st.integers(0, 1000))
def test_top_k_hits_keeps_true_neighbours_with_bounded_output(
    noise, k, batch_size, seed
):
    rng = np.random.default_rng(seed)
    vectors = make_clustered_vectors(3, 200, noise=noise, seed=seed)
    points = make_clustered_vectors(3, 4, seed=seed)
    ids = rng.permutation(600)
    cids = rng.integers(0, 3, 600)
    probe_lists = np.array([rng.permutation(4)[:2] for _ in points])
    queries = {
        "query": range(12),
        "_vector": to_packed(points),
        "_clusters": to_lists(probe_lists),
    }
    candidates = pa.table({"id": ids, "_cluster": cids, "_vector": to_lists(vectors)})
    batches = candidates.to_batches(batch_size)

    (hits,) = top_k_hits(QueryBatch(pa.table(queries)), batches, ["id"], k)
    for query_id, query_hits in group_rows(hits.to_pylist(), "query").items():
        is_probed = np.isin(cids, probe_lists[query_id])
        top_hits = sorted((hit["distance"], hit["id"]) for hit in query_hits)[:k]
        expected = top_k_nearest(
            distances(points[query_id], vectors[is_probed]), ids[is_probed], k
        )
        assert [(key, distance) for distance, key in top_hits] == expected
    assert len(set(hits["query"].to_pylist())) == 12
    assert len(batches) > 1 or hits.num_rows <= 12 * 2 * 3 * k


def test_grid_assigns_each_pair_to_one_cell_and_splits_hot_clusters():
    candidate_counts = {2: 5, 3: 1000, 9: 20, 11: 30}
    query_counts = {2: 50, 3: 300, 9: 10, 11: 10, 40: 1}
    grid = Grid.plan(
        query_counts,
        candidate_counts,
        queries=300,
        parallelism=4,
        limits=SMALL_JOIN_LIMITS,
    )
    cids = np.repeat(list(candidate_counts), list(candidate_counts.values()))
    candidate_cells = grid.candidate_cells(cids, -np.arange(len(cids))).to_pylist()
    probe_lists = [
        [cid for cid, count in query_counts.items() if query_id < count]
        for query_id in range(300)
    ]
    query_routes = grid.query_cells(pa.array(probe_lists), np.arange(300)).to_pylist()

    for probed_cids, routes in list(zip(probe_lists, query_routes))[::17]:
        for cid, cells in zip(cids, candidate_cells):
            match_count = sum(
                route["_cell"] in cells and cid in route["_clusters"]
                for route in routes
            )
            assert match_count == (cid in probed_cids)
    query_cells = [[route["_cell"] for route in routes] for routes in query_routes]
    for side, limit in (
        (candidate_cells, SMALL_JOIN_LIMITS.cell_candidates),
        (query_cells, SMALL_JOIN_LIMITS.cell_queries),
    ):
        rows_per_cell = Counter(cell for cells in side for cell in cells)
        assert max(rows_per_cell.values()) <= limit and max(rows_per_cell) < grid.cells


def test_broadcast_limit_decreases_with_query_size():
    assert JoinLimits().for_queries_of(384, 64) == JoinLimits()
    assert JoinLimits().for_queries_of(384, 65_536).broadcast_queries == 128


@pytest.fixture(scope="module")
def index(table, codebook, tmp_path_factory):
    return index_with_codebook(
        table("doc_vectors"), codebook, str(tmp_path_factory.mktemp("index"))
    )


def test_shuffle_join_matches_reference_sql(table, odd, index, capsys):
    queries = table("query_vectors").drop("edition")
    columns = ["query_id", "rank", "doc_id", "distance"]
    probed_hits = search_index(index, queries, 32, limits=SMALL_JOIN_LIMITS)
    assert "FlatMapCoGroupsInArrow" in get_query_plan(probed_hits, capsys)
    assert_rows_equal(
        probed_hits.select(columns), odd.sql(PROBED_HITS), "query_id rank"
    )

    adaptive_hits = search_index(
        index, queries, Probing(1, min_postings=50), limits=SMALL_JOIN_LIMITS
    )
    assert_rows_equal(
        adaptive_hits.select(*columns, "probes"),
        odd.sql(ADAPTIVE_PROBE_HITS),
        "query_id rank",
    )

    exact_hits = exact_search(
        table("eval_queries"), table("doc_vectors"), limits=SMALL_JOIN_LIMITS
    )
    assert_rows_equal(exact_hits.select(columns), odd.sql(EXACT_HITS), "query_id rank")


def test_small_query_batch_does_not_shuffle_postings(table, index, capsys):
    plan = get_query_plan(
        search_index(index, table("eval_queries").filter("query_id = 0"), 1), capsys
    )
    assert plan.count("+- Exchange") == 1 and "EqualTo(cid," in plan


def test_search_without_valid_queries_returns_no_hits(table, index):
    assert (
        search_index(
            index, table("query_vectors").filter("embedding IS NULL"), 4
        ).count()
        == 0
    )


def test_exact_search_rejects_conflicting_column_names(table):
    with pytest.raises(InvalidOptionError, match="distinct names"):
        exact_search(table("doc_vectors"), table("doc_vectors"))


def test_probing_stops_at_margin_and_doubles_until_min_postings():
    leaf_distances = np.tile([0, 0.1, 0.2, 0.3, 0.4, 0.5], (3, 1))
    posting_counts = np.array(
        [[9, 9, 9, 9, 9, 9], [1, 1, 9, 0, 0, 0], [0, 0, 0, 0, 1, 0]]
    )
    assert Probing(3).counts(leaf_distances, posting_counts).tolist() == [3, 3, 3]
    assert Probing(3, margin=0.1).counts(leaf_distances, posting_counts).tolist() == [
        2,
        2,
        2,
    ]
    assert Probing(1, min_postings=9).counts(
        leaf_distances, posting_counts
    ).tolist() == [1, 4, 6]
