import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from nearlake.llm.top_k import exact_top_k
from nearlake.llm.va_file import ApproximationFile, search_pages
from tests.llm.corpora import with_conflicting_columns


def brute_force_top_k(vectors, queries, k, exclude_self):
    hits = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in vectors
            if vec_id != query_id or not exclude_self
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(hits)


def table(spark, rows, element_type="bigint"):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id bigint, embedding array<{element_type}>")
    )


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 999),
    st.integers(1, 60),
    st.integers(1, 8),
    st.sampled_from([1, 3, 10**8]),
)
def test_single_page_search_matches_brute_force(seed, num_rows, bits, max_abs):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(num_rows)
    vectors = rng.integers(-max_abs, max_abs + 1, (num_rows, seed % 4 + 1))
    hits = ApproximationFile.build(ids, vectors, bits).search(vectors, 4, ids)
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows, rows, 4, True)
    ]
    assert sorted(zip(ids[hits.queries], hits.ids, hits.scores)) == sorted(expected)


def build_approximation_files(ids, vectors, num_pages, bits=6):
    return [
        ApproximationFile.build(ids[n::num_pages], vectors[n::num_pages], bits)
        for n in range(num_pages)
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 999),
    st.integers(5, 60),
    st.integers(1, 8),
    st.sampled_from([1, 3, 10**9]),
)
def test_cross_page_pruning_preserves_hits_and_ties(seed, num_rows, bits, max_abs):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(num_rows)
    base_vectors = rng.integers(-max_abs, max_abs + 1, (9, seed % 4 + 1))
    vectors = base_vectors[rng.integers(0, len(base_vectors), num_rows)]
    hits = search_pages(
        build_approximation_files(ids, vectors, 5, bits), vectors, 4, ids
    )
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = [
        (query_id, *hit) for query_id, _, *hit in brute_force_top_k(rows, rows, 4, True)
    ]
    assert sorted(zip(ids[hits.queries], hits.ids, hits.scores)) == sorted(expected)


def test_cross_page_pruning_skips_most_reads():
    vectors = np.random.default_rng(0).normal(size=(8000, 32))
    pages = build_approximation_files(np.arange(8000), vectors, 8)
    queries = vectors[::40]
    baseline_reads = sum(page.search(queries, 10).reads for page in pages)
    assert search_pages(pages, queries, 10).reads < baseline_reads / 2


def test_search_reads_few_vectors_despite_many_duplicates():
    vectors = np.random.default_rng(0).normal(size=(6000, 32))
    vectors[:2000], vectors[2000] = vectors[0], 0
    hits = ApproximationFile.build(np.arange(6000), vectors, 6).search(
        vectors[::20], 10
    )
    assert len(hits.ids) == 3000 and hits.reads < 0.015 * 300 * 6000


def test_blocked_search_matches_brute_force_with_ties_and_edge_case_rows(spark):
    rng = np.random.default_rng(1)
    valid_rows = list(
        enumerate(rng.integers(-3, 4, (200, 5)).tolist() + [[3] * 5] * 100)
    )
    valid_rows += [(300, []), (301, [9]), (302, [1] * 8), (299, [3] * 5)]
    invalid_rows = [(400, None), (401, [1, None, 1, 1, 1]), (None, [9] * 5)]
    query_rows = valid_rows[::10] + valid_rows[301:303]
    vectors = table(spark, valid_rows + invalid_rows)
    queries = table(spark, query_rows + invalid_rows)
    hits = exact_top_k(vectors, queries, 7, skip_own=True, bits=2, block_components=200)
    assert sorted(map(tuple, hits.collect())) == brute_force_top_k(
        valid_rows, query_rows, 7, True
    )


def test_full_tiles_with_mixed_integer_widths(spark):
    rng = np.random.default_rng(2)
    limits = rng.choice([2**7, 2**15, 2**31, 2**40], 200, p=[0.85, 0.05, 0.05, 0.05])
    vector_rows = [
        (n, rng.integers(-limit, limit, 2).tolist()) for n, limit in enumerate(limits)
    ]
    query_rows = list(enumerate(rng.integers(-128, 128, (80, 2)).tolist()))
    hits = exact_top_k(
        table(spark, vector_rows), table(spark, query_rows), 30, block_components=8
    )
    assert sorted(map(tuple, hits.collect())) == brute_force_top_k(
        vector_rows, query_rows, 30, False
    )


def test_handles_floats_fewer_than_k_rows_and_empty_tables(spark):
    valid_rows = [(1, [0.5, 1.0]), (2, [-2.0, 0.25])]
    vectors = table(
        spark, [*valid_rows, (3, [math.nan, 1.0]), (4, [1.0, -math.inf])], "float"
    )
    hits = exact_top_k(vectors, vectors, 5)
    assert sorted(map(tuple, hits.collect())) == brute_force_top_k(
        valid_rows, valid_rows, 5, False
    )
    assert exact_top_k(vectors.limit(0), vectors, 5).collect() == []
    assert exact_top_k(vectors, vectors.limit(0), 5).collect() == []
    single_vector = vectors.filter("vec_id = 1")
    assert exact_top_k(single_vector, single_vector, 5, skip_own=True).collect() == []
