"""Test per-task top-k results and memory usage when scoring many near-duplicate candidates."""

import tracemalloc

import numpy as np
import pyarrow as pa

from nearlake.functions.batches import to_lists, to_packed
from nearlake.functions.bitmaps import to_bitmaps
from nearlake.functions.geometry import round_distances, normalize_rows
from nearlake.functions.scoring import QueryBatch, top_k_hits

K = 5
POINTS = np.random.default_rng(0).normal(size=(200, 16)).astype(np.float32)


def make_near_duplicate_vectors(size: int) -> np.ndarray:
    return (1 + np.random.default_rng(1).normal(0, 2e-6, (size, 16))).astype(np.float32)


def search_vectors(vectors: np.ndarray) -> pa.Table:
    """Return the top-k hits in `vectors` for each of `POINTS`, scanning the lowest IDs last."""
    ids = np.arange(len(vectors))
    leaf_ids = ids[::-1] // 10
    cids = np.unique(leaf_ids)
    probe_bitmaps = to_bitmaps([cids], cids).take(np.zeros(len(POINTS), int))
    queries = {
        "query": range(len(POINTS)),
        "_vector": to_lists(POINTS),
        "_clusters": probe_bitmaps,
    }
    candidates = pa.record_batch(
        {"id": ids, "_cluster": leaf_ids, "_vector": to_packed(vectors)}
    )
    (hits,) = top_k_hits(QueryBatch(pa.table(queries), cids), [candidates], ["id"], K)
    return hits


def test_task_keeps_only_top_k_near_duplicates_across_leaves():
    vectors = make_near_duplicate_vectors(1000)
    hits = search_vectors(vectors).sort_by(
        [(n, "ascending") for n in ("query", "distance", "id")]
    )
    distances = round_distances(1 - normalize_rows(POINTS) @ normalize_rows(vectors).T)
    expected = np.argsort(distances, axis=1, kind="stable")[:, :K]
    assert np.array_equal(hits["id"].to_numpy(), expected.ravel())


def test_task_does_not_materialize_full_distance_matrix():
    vectors = make_near_duplicate_vectors(4000)
    search_vectors(vectors[:100])
    tracemalloc.start()
    try:
        search_vectors(vectors)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * len(POINTS) * len(vectors)
