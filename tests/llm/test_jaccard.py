import itertools
import random
import re
import string
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearlake.llm import jaccard, screening
from nearlake.llm.components import connected_components
from nearlake.llm.segments import SignatureScheme
from tests.llm.corpora import apply_random_edits, prose, make_text_df

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)
    } - {()}


def exact_similar_pairs(shingle_sets, threshold):
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    candidates = (
        (i, j, a, b)
        for (i, a), (j, b) in pairs
        if 0 < len(a) < 9 * len(b) < 81 * len(a)
    )
    return [
        (i, j)
        for i, j, a, b in candidates
        if len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]


def reference_component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def make_edge_case_texts():
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \t",
        "one",
        "ONE\n",
        "one two",
        "É",
        "é",
        "a a a a a a a a",
        "a a a a a a",
    ]
    for size in (6, 12, 25, 60, 150, 400):
        revision = prose(rng, size)
        for _ in range(12):
            texts += [
                revision := apply_random_edits(
                    rng, revision, rng.randint(0, 1 + size // 40)
                ),
                prose(rng, size),
            ]
    original = prose(rng, 120)
    boilerplate = prose(rng, 100)
    texts += [original] * 60 + [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(200)
    ]
    texts += [f"{boilerplate} {prose(rng, rng.randint(1, 60))}" for _ in range(80)]
    texts += [long_text := prose(rng, 60_000), apply_random_edits(rng, long_text, 300)]
    return rng.sample(texts, len(texts))


@settings(max_examples=400, deadline=None)
@given(
    st.integers(0, 10**6), st.integers(1, 300), st.sampled_from([30, 50, 80, 90, 100])
)
def test_probe_allocation_has_no_false_negatives_at_threshold(
    seed, overlap, threshold_pct
):
    rng = np.random.default_rng(seed)
    scheme = SignatureScheme(Fraction(threshold_pct, 100), 3)
    universe = rng.integers(0, 2**64, overlap * 100 // threshold_pct, np.uint64)
    split = rng.integers(0, len(universe) - overlap + 1)
    small, large = sorted(
        [np.sort(universe[: split + overlap]), np.sort(universe[split:])], key=len
    )

    signatures = scheme.signatures(large)
    probes = scheme.probe_keys(
        large, signatures, rng.choice([1, 2, 10**6], len(signatures))
    )
    assert np.intersect1d(probes, scheme.index_keys(small)).size
    shared_counts = Counter(
        (np.intersect1d(signatures, scheme.signatures(small)) & 1).tolist()
    )
    for min_shared in (scheme.must_share(len(small)), scheme.must_share(len(large))):
        assert shared_counts[0] >= min_shared[0] or shared_counts[1] >= min_shared[1]


def test_probe_allocation_uses_neighbourhoods_to_avoid_hot_keys():
    scheme = SignatureScheme(Fraction(9, 10), 3)
    query_set = np.sort(np.random.default_rng(0).integers(0, 2**64, 600, np.uint64))
    hot_keys = scheme.signatures(query_set)[::2]
    probes = scheme.probe_keys(query_set, hot_keys, np.full(len(hot_keys), 10_000))
    assert not np.intersect1d(probes, hot_keys).size


def test_probe_allocation_does_not_match_unrelated_sets_on_empty_segments():
    rng = np.random.default_rng(0)
    scheme = SignatureScheme(Fraction(4, 5), 5)
    query_set, *unrelated = np.sort(rng.integers(0, 2**64, (50, 600), np.uint64))
    signatures = scheme.signatures(query_set)
    index_keys = np.hstack(list(map(scheme.index_keys, unrelated)))
    hot_keys = np.union1d(signatures[::3], np.intersect1d(signatures, index_keys))
    probes = scheme.probe_keys(query_set, hot_keys, np.full(len(hot_keys), 10_000))
    assert not np.intersect1d(probes, index_keys).size


@pytest.mark.parametrize("threshold, words", [(0.9, 3), (0.8, 5)])
def test_components_match_brute_force(spark, monkeypatch, threshold, words):
    monkeypatch.setattr(screening, "_LONG_LIST", 20)
    texts = make_edge_case_texts()
    shingle_sets = [shingles(text, words) for text in texts]
    labels = reference_component_labels(
        len(texts), exact_similar_pairs(shingle_sets, threshold)
    )
    components_df = jaccard.similarity_components(
        make_text_df(spark, texts), threshold, words, block_shingles=9000
    )
    assert sorted(map(tuple, components_df.collect())) == list(
        zip(itertools.count(), map(len, shingle_sets), labels)
    )


def test_similar_pairs_and_membership_match_brute_force(spark):
    texts = make_edge_case_texts()
    shingle_sets = [shingles(text, 2) for text in texts]
    canonical_ids = [
        shingle_sets.index(s) if s else i for i, s in enumerate(shingle_sets)
    ]
    membership, pairs = jaccard.similar_pairs(
        make_text_df(spark, texts), 0.7, 2, block_shingles=9000
    )
    assert sorted(map(tuple, membership.collect())) == list(enumerate(canonical_ids))
    expected_pairs = [
        (a, b)
        for a, b in exact_similar_pairs(shingle_sets, 0.7)
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert sorted(map(tuple, pairs.collect())) == expected_pairs


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_keys(spark):
    rng = random.Random(1)
    a, b, c = (prose(rng, 200) for _ in range(3))
    rows = [
        (7, a),
        (7, a),
        (7, b),
        (None, a),
        (9, f"{a} more"),
        (None, c),
        (3, None),
        (3, None),
    ]
    docs = make_text_df(spark, [text for _, text in rows], [key for key, _ in rows])
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    input_rows = docs.collect()
    assert deduplicated_df.columns == docs.columns
    assert Counter(deduplicated_df.collect()) == Counter(
        input_rows[i] for i in (0, 2, 5, 6, 7)
    )


def test_similarity_components_handles_empty_input(spark):
    assert jaccard.similarity_components(make_text_df(spark, [])).collect() == []


def test_connected_components_handles_paths_stars_and_loops(spark):
    edges = (
        [(n, n + 1) for n in range(24)]
        + [(99, n) for n in range(50, 60)]
        + [(70, 70), (1, 0)]
    )
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    expected = reference_component_labels(100, edges)
    assert (
        len(actual) == 36
        and len({(label, expected[node]) for node, label in actual.items()}) == 2
    )
    assert len(set(actual.values())) == 2
