"""Memory usage and shuffle behaviour of searches with too many queries to broadcast."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, nullif

from nearlake import runtime
from nearlake.functions.batches import to_packed
from nearlake.functions.bitmaps import to_bitmaps, bitmaps_to_mask
from nearlake.functions.lvq import quantize
from nearlake.functions.scoring import QueryBatch, top_k_hits
from nearlake.models.grid import Grid, JoinLimits
from nearlake.operators import index_join, pairs, search
from nearlake.plans import editions, searching
from nearlake.plans.indexing import create_index
from tests.brute_force import distances, group_rows, top_k_nearest, collect_rows, unit
from tests.helpers import get_query_plan, make_clustered_vectors, make_vector_df

SMALL_JOIN_LIMITS = JoinLimits(broadcast_queries=3, cell_queries=32)
MATRIX = np.vstack(
    [
        make_clustered_vectors(900, 1, 32),
        make_clustered_vectors(10, 30, 32, noise=0.05, seed=1),
    ]
)


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("index"))
    return create_index(make_vector_df(spark, MATRIX), folder, nlist=100, dimension=32)


@pytest.fixture
def stored_plans(monkeypatch, capsys):
    """Capture the query plan of each intermediate DataFrame that a search materializes."""
    plans, materialize = [], search.materialize

    def spy_materialize(df):
        plans.append(get_query_plan(df, capsys))
        return materialize(df)

    monkeypatch.setattr(search, "materialize", spy_materialize)
    return plans


def count_python_operators(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) (ArrowEvalPython|MapInArrow)", plan, re.MULTILINE))


def test_task_peak_memory_is_under_one_byte_per_probe():
    cids = 3 * np.arange(4096)
    points = make_clustered_vectors(2000, 1, 8)
    full_bitmaps = to_bitmaps([cids], cids).take(np.zeros(len(points), int))
    queries = {
        "query": range(len(points)),
        "_vector": to_packed(points),
        "_clusters": full_bitmaps,
    }
    postings = pa.record_batch(
        {"id": range(4), "_cluster": cids[-4:], **quantize(unit(points[:4]))}
    )
    tracemalloc.start()
    try:
        (hits,) = top_k_hits(QueryBatch(pa.table(queries), cids), [postings], ["id"], 1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(set(hits["query"].to_pylist())) == len(points)
    assert peak_bytes < len(points) * len(cids)


def test_adaptive_probing_grid_join_matches_broadcast(spark, index):
    queries = make_vector_df(
        spark, np.vstack([MATRIX[::20], MATRIX[[0] * 5]]), "query_id"
    )
    queries = queries.withColumn("query_id", nullif("query_id", lit(7)))
    broadcast_hits = search.search_index(index, queries).collect()
    grid_hits = search.search_index(index, queries, limits=SMALL_JOIN_LIMITS).collect()
    assert len(grid_hits) == 650 and set(grid_hits) == set(broadcast_hits)
    assert {hit.probes for hit in grid_hits} == {12, 48, 100}


@pytest.mark.parametrize("rows", [10**5, 10**6, 10**8])
def test_self_search_replicates_each_query_twice_at_any_scale(rows):
    query_counts = dict.fromkeys(range(4000), rows)
    candidate_counts = dict.fromkeys(range(4000), rows // 4000)
    grid = Grid.plan(
        query_counts, candidate_counts, rows, 24, JoinLimits(), stored=True
    )
    assert grid.slices.sum() == 2 and grid.cells >= 24
    assert rows / grid.lanes.min() <= JoinLimits().cell_queries


def test_query_packing_and_probe_selection_share_one_python_operator(
    spark, index, stored_plans
):
    search.search_index(index, make_vector_df(spark, MATRIX[-2:], "query_id"))
    assert count_python_operators(stored_plans[0]) == 1


def test_rerank_shuffles_far_fewer_vectors_than_candidate_pairs(
    spark, index, monkeypatch
):
    points = MATRIX[900:]
    shuffled_counts = []
    by_cell = pairs.by_cell

    def spy_by_cell(df, grid):
        shuffled_counts.append(df.count())
        return by_cell(df, grid)

    monkeypatch.setattr(pairs, "by_cell", spy_by_cell)
    queries = make_vector_df(spark, points, "query_id")
    vectors = make_vector_df(spark, MATRIX)
    candidates = search.search_index(index, queries, 8, k=30, with_cid=True)
    limits = JoinLimits(cell_queries=25, cell_candidates=25)
    hits = collect_rows(
        search.rerank(candidates, queries, vectors, dimension=32, limits=limits)
    )
    assert len(hits) == 10 * len(points) and sum(shuffled_counts) < 30 * len(points) / 4
    for query_id, query_hits in group_rows(hits, "query_id").items():
        query_hits = sorted(query_hits, key=lambda hit: hit["rank"])
        expected = top_k_nearest(
            distances(points[query_id], MATRIX), np.arange(len(MATRIX)), 10
        )
        assert [(hit["doc_id"], hit["distance"]) for hit in query_hits] == expected


def test_text_embedding_runs_separately_from_probe_selection(
    table, encoder, folder, stored_plans
):
    documents = table("live_documents").filter("doc_id % 4 = 0")
    index = searching.index_documents(documents, encoder, folder)
    searching.semantic_search(
        index, documents, encoder, table("search_requests").distinct()
    )
    assert count_python_operators(stored_plans[0]) == 1


def test_adaptive_probing_scans_each_leaf_once_per_query(spark, index, monkeypatch):
    scan_counts = []
    nearest_postings = search.nearest_postings

    def spy_nearest_postings(index, queries, *args):
        scan_counts.append(
            bitmaps_to_mask(queries.toArrow()["_clusters"], index.leaf_map.cids).sum()
        )
        return nearest_postings(index, queries, *args)

    monkeypatch.setattr(search, "nearest_postings", spy_nearest_postings)
    hits = search.search_index(index, make_vector_df(spark, MATRIX[::40], "query_id"))
    assert len(scan_counts) > 1
    assert sum(scan_counts) == sum(
        hit.probes for hit in hits.filter("rank = 1").collect()
    )


def test_large_query_batch_does_not_shuffle_postings(spark, index, capsys):
    queries = make_vector_df(spark, MATRIX[::10], "query_id")
    plan = get_query_plan(
        search.search_index(index, queries, 4, limits=SMALL_JOIN_LIMITS), capsys
    )
    assert "FlatMapCoGroupsInArrow" in plan and "code#" not in plan


def test_large_query_batch_does_not_shuffle_vectors_or_bitmaps(spark, index, capsys):
    queries = make_vector_df(
        spark, np.vstack([MATRIX[::10], MATRIX[[0] * 5]]), "query_id"
    )
    plan = get_query_plan(
        search.search_index(index, queries, 4, limits=SMALL_JOIN_LIMITS), capsys
    )
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\s*\nInput (.*)", plan, re.MULTILINE
    )
    assert exchange_inputs and not re.search(
        "_vector|_clusters", "".join(exchange_inputs)
    )


def test_small_row_groups_apply_only_to_query_writes(spark):
    df = spark.range(1000, numPartitions=1)
    with runtime.scratch_layout(index_join.QUERY_WRITE_OPTIONS):
        files = runtime.materialize(df).inputFiles()
    files += runtime.materialize(df).inputFiles()
    assert [pq.read_metadata(file).num_row_groups for file in files] == [4, 1]


def test_reads_queries_across_files_and_row_groups(tmp_path):
    points = MATRIX[:40].astype(np.float32)
    paths = [tmp_path / "a b%20+", tmp_path / "c"]
    queries = pa.table(
        {"_vector": to_packed(points), "_clusters": [bytes([n]) for n in range(40)]}
    )
    for i, path in enumerate(paths):
        pq.write_table(queries.slice(20 * i, 20), path, row_group_size=6)
    query_ids = [39, 5, 20, 6, 19, 0]
    locations = [
        {"_search": n, "path": paths[n // 20].as_uri(), "row": n % 20}
        for n in query_ids
    ]
    actual = index_join._read_queries(pa.Table.from_pylist(locations), 32)
    assert actual.to_pylist() == [
        {"_search": n, "_vector": points[n].tolist(), "_clusters": bytes([n])}
        for n in sorted(query_ids)
    ]


def test_edition_search_grid_join_matches_broadcast(spark, folder):
    vectors = make_vector_df(spark, MATRIX, edition=["a", "b/c", "b/c", "é %"] * 300)
    indexes = editions.index_per_edition(vectors, folder, dimension=32)
    queries = make_vector_df(spark, MATRIX[::25], "query_id", _scope=[-1, 0, 1, 2] * 12)
    broadcast_hits = search.search_index(indexes, queries, 6).collect()
    grid_hits = search.search_index(
        indexes, queries, 6, limits=SMALL_JOIN_LIMITS
    ).collect()
    assert len(grid_hits) == 480 and set(grid_hits) == set(broadcast_hits)
