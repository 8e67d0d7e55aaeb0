"""Check jobs that have SQL equivalents against independent NumPy and plain Python references."""

import itertools
import re
from collections import Counter
from functools import cache

import numpy as np

from nearlake.queries import clusters, documents, quality, searches, store, vectors
from tests.brute_force import (
    assert_rows_equal,
    distances,
    encode,
    group_rows,
    top_k_nearest,
)

# A different summation order can change a distance by one rounding step.
DISTANCE_TOLERANCE = 1.1e-6


class ReferenceIndex:
    """In-memory NumPy index of the valid vectors, built with the stored codebook."""

    def __init__(self, tables):
        valid_vectors = tables.usable("doc_vectors")
        leaves = tables.rows("leaf_centroids")
        self.ids = np.array(list(valid_vectors))
        self.units = np.array(list(valid_vectors.values()))
        self.cids, self.roots, self.centres = (
            np.array([leaf[name] for leaf in leaves])
            for name in ("cid", "root_id", "centroid")
        )
        self.leaf_of = distances(self.units, self.centres).argmin(axis=1)
        self.sizes = np.bincount(self.leaf_of, minlength=len(leaves))
        codes = list(map(encode, self.units))
        self.scales, offsets = (
            np.float32([[code[name]] for code in codes]) for name in ("scale", "lo")
        )
        self.decoded = offsets + self.scales * np.array(
            [list(code["code"]) for code in codes], float
        )

    def probes(self, query):
        return np.argsort(distances(query, self.centres), kind="stable")

    def coded_hits(self, query, nprobe, k=10):
        rows = np.flatnonzero(np.isin(self.leaf_of, self.probes(query)[:nprobe]))
        return top_k_nearest(
            (((self.decoded[rows] - query) ** 2).sum(axis=1) / 2).round(6), rows, k
        )

    def true_rows(self, query):
        return np.argsort(distances(query, self.units), kind="stable")[:10]

    def depths(self, query):
        return np.argsort(self.probes(query))[self.leaf_of[self.true_rows(query)]] + 1

    def mean_candidates(self, queries, nprobe):
        return np.mean(
            [self.sizes[self.probes(query)[:nprobe]].sum() for query in queries]
        )


get_reference_index = cache(ReferenceIndex)


def assert_tuples_equal(df, expected, key, tolerance=DISTANCE_TOLERANCE):
    assert_rows_equal(
        df,
        [dict(zip(df.columns, row, strict=True)) for row in expected],
        key,
        tolerance,
    )


def test_lvq_full_scan(spark, tables):
    index = get_reference_index(tables)
    expected = [
        (query_id, rank, index.ids[row], distance)
        for query_id, query in tables.usable("eval_queries").items()
        for rank, (row, distance) in enumerate(index.coded_hits(query, None), 1)
    ]
    assert_tuples_equal(
        searches.lvq_full_scan(spark, tables.folder), expected, "query_id rank"
    )


def test_rerank_search(spark, tables):
    index, expected = get_reference_index(tables), []
    for query_id, query in tables.usable("query_vectors").items():
        candidates = [row for row, _ in index.coded_hits(query, 32, k=40)]
        reranked = top_k_nearest(
            distances(query, index.units[candidates]), candidates, 10
        )
        for rank, (row, distance) in enumerate(reranked, 1):
            expected.append(
                (query_id, rank, index.ids[row], distance, candidates.index(row) + 1)
            )
    assert_tuples_equal(
        searches.rerank_search(spark, tables.folder), expected, "query_id rank"
    )


def test_route_through_roots(spark, tables):
    index = get_reference_index(tables)
    roots = tables.rows("root_centroids")
    expected = []
    for query_id, query in tables.usable("query_vectors").items():
        root_distances = distances(query, [root["centroid"] for root in roots])
        nearest_roots = dict(
            top_k_nearest(root_distances, [r["root_id"] for r in roots], 4)
        )
        order = index.probes(query)
        for rank, leaf in enumerate(
            order[np.isin(index.roots[order], list(nearest_roots))][:32], 1
        ):
            leaf_columns = index.cids[leaf], index.roots[leaf]
            distance = distances(query, index.centres[leaf])
            expected.append(
                (query_id, rank, *leaf_columns, distance, leaf in order[:32])
            )
    assert_tuples_equal(
        searches.route_through_roots(spark, tables.folder),
        expected,
        "query_id probe_rank",
    )


def test_recall_by_nprobe(spark, tables):
    index = get_reference_index(tables)
    queries = tables.usable("eval_queries").values()
    expected = []
    depths = np.concatenate([index.depths(query) for query in queries])
    for nprobe in 2 ** np.arange(11):
        results = (dict(index.coded_hits(query, nprobe)) for query in queries)
        true_positives = sum(
            row in hits
            for q, hits in zip(queries, results)
            for row in index.true_rows(q)
        )
        counts = len(depths), (depths <= nprobe).sum(), true_positives
        mean_candidates = index.mean_candidates(queries, nprobe)
        expected.append(
            (nprobe, *counts, true_positives / len(depths), mean_candidates)
        )
    assert_tuples_equal(
        quality.recall_by_nprobe(spark, tables.folder), expected, "nprobe"
    )


def test_tune_nprobe(spark, tables):
    index = get_reference_index(tables)
    queries = tables.usable("eval_queries").values()
    expected = []
    depths = np.concatenate([index.depths(query) for query in queries])
    for percent in (50, 80, 90, 95, 99, 100):
        sufficient_nprobes = (
            n
            for n in itertools.count(1)
            if 100 * sum(depths <= n) >= percent * len(depths)
        )
        nprobe = next(sufficient_nprobes)
        scan_fraction = index.mean_candidates(queries, nprobe) / len(index.ids)
        expected.append((percent, nprobe, np.mean(depths <= nprobe), scan_fraction))
    assert_tuples_equal(
        quality.tune_nprobe(spark, tables.folder), expected, "target_percent"
    )


def test_search_read_cost(spark, tables):
    index, expected = get_reference_index(tables), []
    nonempty_leaves = np.flatnonzero(index.sizes)
    for query_id, query in tables.usable("query_vectors").items():
        is_read = np.isin(nonempty_leaves, index.probes(query)[:32])
        num_ranges = sum(
            read
            for (read, _), _ in itertools.groupby(
                zip(is_read, index.roots[nonempty_leaves])
            )
        )
        sizes = index.sizes[nonempty_leaves[is_read]]
        buckets = set(index.roots[nonempty_leaves[is_read]])
        read_stats = sizes.sum(), 384 * sizes.sum(), sizes.max(initial=0)
        expected.append((query_id, len(sizes), len(buckets), num_ranges, *read_stats))
    assert_tuples_equal(
        quality.search_read_cost(spark, tables.folder), expected, "query_id"
    )


def test_cluster_health(spark, tables):
    index, expected = get_reference_index(tables), []
    for leaf, centroid in enumerate(index.centres):
        rows = np.flatnonzero(index.leaf_of == leaf)
        metrics = [None] * 5
        if len(rows):
            member_distances = distances(centroid, index.units[rows])
            vector_sum = index.units[rows].sum(axis=0)
            exemplar_id = index.ids[rows[member_distances.argmin()]]
            title = tables.documents.get(exemplar_id, {}).get("title")
            drift = distances(centroid, vector_sum) if vector_sum.any() else None
            metrics = [
                member_distances.mean(),
                member_distances.max(),
                drift,
                exemplar_id,
                title,
            ]
        size_stats = len(rows), len(rows) / index.sizes.mean()
        expected.append((index.cids[leaf], index.roots[leaf], *size_stats, *metrics))
    assert_tuples_equal(clusters.cluster_health(spark, tables.folder), expected, "cid")


def test_lvq8_error_report(spark, tables):
    index, expected = get_reference_index(tables), []
    for edition, edition_rows in group_rows(
        tables.rows("doc_vectors"), "edition"
    ).items():
        mask = np.isin(index.ids, [row["doc_id"] for row in edition_rows])
        if mask.any():
            errors = (index.decoded - index.units)[mask]
            is_constant = index.scales[mask] == 0
            metrics = np.mean(errors**2), np.abs(errors).max()
            expected.append((edition, mask.sum(), *metrics, is_constant.sum()))
    assert_tuples_equal(
        vectors.lvq8_error_report(spark, tables.folder), expected, "edition", 1e-15
    )


def _classify_article(article) -> dict:
    text = " ".join((article["text"] or "").split())
    raw_id = (article["id"] or "").strip()
    is_valid_id = (
        re.fullmatch("[+-]?[0-9]+", raw_id) and -(2**63) <= int(raw_id) < 2**63
    )
    reasons = {
        "no_text": not text,
        "short_text": len(text) < 80,
        "no_title": not (article["title"] or "").split(),
        "bad_id": not is_valid_id,
        "kept": True,
    }
    group = article["edition"], next(filter(reasons.get, reasons))
    return {
        "group": group,
        "page": int(raw_id) if is_valid_id else None,
        "url": article["url"],
    }


def test_audit_article_intake(spark, tables):
    totals = Counter(row["edition"] for row in tables.rows("articles"))
    expected = []
    for group, rows in group_rows(
        list(map(_classify_article, tables.rows("articles"))), "group"
    ).items():
        page_ids = {row["page"] for row in rows} - {None}
        urls = [row["url"] for row in rows]
        expected.append(
            (
                *group,
                len(rows),
                len(page_ids),
                urls.count(None),
                len(rows) / totals[group[0]],
            )
        )
    assert_tuples_equal(
        documents.audit_article_intake(spark, tables.folder),
        expected,
        "edition verdict",
    )


def test_diff_releases(spark, tables):
    sites, expected = {}, []
    for row in tables.rows("store_objects"):
        site, release, path = row["file_path"].split("/", 2)
        sites.setdefault(site, {}).setdefault(release, {})[path] = row["payload"]
    for site, releases in sites.items():
        for previous, current in itertools.pairwise([None, *sorted(releases)]):
            old, new = releases.get(previous, {}), releases[current]
            uploads = [
                payload for path, payload in new.items() if old.get(path) != payload
            ]
            added = len(new.keys() - old.keys())
            removed = len(old.keys() - new.keys())
            counts = added, removed, len(uploads) - added, len(new) - len(uploads)
            expected.append((site, current, previous, *counts, sum(map(len, uploads))))
    assert_tuples_equal(
        store.diff_releases(spark, tables.folder), expected, "site release_name"
    )
