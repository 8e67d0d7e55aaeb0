"""Brute-force reference implementations and assertions for checking the library's results."""

import string
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from functools import cache, cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import regex

SPECIAL_TOKEN = regex.compile(r"(\[(?:PAD|UNK|CLS|SEP|MASK)\])")
CONTROL_CHARACTER = regex.compile(r"(?![\t\n\r])[\ufffd\p{Cc}\p{Cf}\p{Co}]")
PUNCTUATION_OR_CJK = regex.compile(
    rf"([\p{{P}}\p{{Unified_Ideograph}}{regex.escape(string.punctuation)}])"
)


def unit(vectors) -> np.ndarray:
    vectors = np.asarray(vectors, float)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def distances(left, right) -> np.ndarray:
    return (1 - unit(left) @ unit(right).T).round(6)


def encode(vector) -> dict:
    values = unit(vector)
    lo, scale = values.min(), np.ptp(values) / 255
    quantized = (
        np.floor((values - lo) / scale + 0.5) if scale else np.zeros(len(values))
    )
    return {"lo": lo, "scale": scale, "code": bytes(quantized.astype(int).tolist())}


def top_k_nearest(dists: np.ndarray, ids, k: int) -> list[tuple[int, float]]:
    """Return the `k` nearest (id, distance) pairs, breaking ties by id."""
    return [(ids[i], dists[i]) for i in np.lexsort((ids, dists))[:k]]


class ReferenceEncoder:
    """Naive character-by-character implementation of the token-table encoder."""

    def __init__(self, rows: list[dict]):
        self.ids = {row["token"]: row["token_id"] for row in rows}
        self.weights = {row["token"]: np.array(row["weights"]) for row in rows}

    def pieces(self, word: str, prefix: str = "") -> list[str]:
        if not word:
            return []
        for end in range(len(word) if len(word) <= 100 else 0, 0, -1):
            if prefix + word[:end] in self.ids:
                rest = self.pieces(word[end:], "##")
                return rest if rest == ["[UNK]"] else [prefix + word[:end], *rest]
        return ["[UNK]"]

    def all_tokens(self, text: str) -> list[str]:
        tokens = []
        for part in SPECIAL_TOKEN.split(text):
            if SPECIAL_TOKEN.fullmatch(part):
                tokens.append(part)
                continue
            decomposed = unicodedata.normalize("NFD", CONTROL_CHARACTER.sub("", part))
            normalized = "".join(
                c.lower() for c in decomposed if unicodedata.category(c) != "Mn"
            )
            for word in PUNCTUATION_OR_CJK.sub(r" \1 ", normalized).split():
                tokens += self.pieces(word)
        return tokens

    @cache
    def tokens(self, text: str) -> tuple[str, ...]:
        return "[CLS]", *self.all_tokens(text)[:254], "[SEP]"

    def pooled(self, text: str) -> np.ndarray:
        return np.mean([self.weights[token] for token in self.tokens(text)], axis=0)

    @cache
    def embed(self, text: str) -> np.ndarray:
        return unit(self.pooled(text)).astype(np.float32)

    def embed_document(self, row: dict) -> np.ndarray:
        return self.embed(row["title"] + "\n\n" + row["text"])


class ReferenceTables:
    """Access to a directory of input tables through DuckDB and PyArrow, independent of Spark."""

    def __init__(self, folder: str):
        self.folder = folder
        self.database = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self.database.read_parquet(str(path)).create_view(path.stem)

    @cache
    def sql(self, query: str) -> list[dict]:
        return self.database.sql(query).to_arrow_table().to_pylist()

    @cache
    def rows(self, name: str) -> list[dict]:
        """Return a table's rows sorted by its first column."""
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        return table.sort_by(table.column_names[0]).to_pylist()

    @cache
    def usable(self, name: str, dimension: int = 384) -> dict[int, np.ndarray]:
        """Return a table's valid vectors, L2-normalized, in ascending key order."""
        vectors = {
            next(iter(row.values())): np.array(row["embedding"] or [], float)
            for row in self.rows(name)
        }
        return {
            key: unit(vector)
            for key, vector in vectors.items()
            if len(vector) == dimension and np.isfinite(vector).all() and vector.any()
        }

    @cached_property
    def model(self) -> ReferenceEncoder:
        return ReferenceEncoder(self.rows("model_tokens"))

    @cached_property
    def documents(self) -> dict[int, dict]:
        return {row["doc_id"]: row for row in self.rows("live_documents")}

    @cached_property
    def requests(self) -> dict[int, dict]:
        rows = self.rows("search_requests")
        return {
            row["request_id"]: row for row in rows if (row["query_text"] or "").strip()
        }

    @cached_property
    def document_vectors(self) -> dict[int, np.ndarray]:
        return {
            key: self.model.embed_document(row) for key, row in self.documents.items()
        }

    @cached_property
    def request_vectors(self) -> dict[int, np.ndarray]:
        return {
            key: self.model.embed(row["query_text"])
            for key, row in self.requests.items()
        }

    @cached_property
    def _leaf_units(self) -> np.ndarray:
        return unit([leaf["centroid"] for leaf in self.rows("leaf_centroids")])

    def leaves_by_distance(self, vector) -> list[dict]:
        order = np.argsort(
            (1 - self._leaf_units @ unit(vector)).round(6), kind="stable"
        )
        return [self.rows("leaf_centroids")[i] for i in order]


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def select_fields(row: dict, names: str) -> dict:
    return {name: row[name] for name in names.split()}


def group_rows(rows: list[dict], column: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return dict(groups)


def _values_match(actual, expected, tolerance: float) -> bool:
    if actual is None or expected is None:
        return actual is expected
    if isinstance(expected, datetime):
        return actual.timestamp() == expected.timestamp()
    if np.asarray(expected).dtype.kind != "f":
        return actual == expected
    return np.shape(actual) == np.shape(expected) and np.allclose(
        actual, expected, 2e-7, tolerance
    )


def assert_rows_equal(df, expected, key: str, tolerance: float = 1e-12) -> None:
    """Assert that `df` has exactly the `expected` rows and columns, with `tolerance` for floats."""
    actual = collect_rows(df)
    expected = list(expected)
    assert len(actual) == len(expected)

    def sort_key(row):
        return [row[name] for name in key.split()]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for name in expected_row:
            assert _values_match(actual_row[name], expected_row[name], tolerance), (
                name,
                actual_row[name],
                expected_row,
            )


def check_hits(
    hits, queries: dict, vectors: dict, id_cols: str, k=10, skip_self=False
) -> list[bool]:
    """Assert that every query has `k` ranked hits, and return per-hit flags for computing recall.

    A flag is true if the hit is no farther than the exact k-th nearest neighbour, within tolerance.
    """
    query_col, hit_col = id_cols.split()
    by_query = group_rows(hits, query_col)
    positions = {key: i for i, key in enumerate(vectors)}
    assert set(by_query) == set(queries)
    unit_vectors = unit(list(vectors.values()))
    in_top_k = []
    results_by_vector = {}
    for key, query_hits in by_query.items():
        exact_dists = 1 - unit_vectors @ unit(queries[key])
        if skip_self:
            exact_dists[positions[key]] = np.inf
        expected_count = min(k, len(vectors) - skip_self)
        query_hits.sort(key=lambda hit: (hit["distance"], hit[hit_col]))
        hit_positions = [positions[hit[hit_col]] for hit in query_hits]
        assert [hit["rank"] for hit in query_hits] == list(range(1, expected_count + 1))
        assert len(set(hit_positions)) == expected_count
        assert np.allclose(
            [hit["distance"] for hit in query_hits],
            exact_dists[hit_positions],
            atol=0.01,
        )
        assert (
            skip_self
            or results_by_vector.setdefault(queries[key].tobytes(), hit_positions)
            == hit_positions
        )
        in_top_k += list(
            exact_dists[hit_positions]
            <= np.sort(exact_dists)[expected_count - 1] + 0.002
        )
    return in_top_k


def nearest_centroid_agreement(groups: list[dict[int, list[np.ndarray]]]) -> float:
    """Return the fraction of vectors assigned to the nearest centroid in their cluster group."""
    is_nearest = []
    for clusters in groups:
        centroids = [np.sum(members, axis=0) for members in clusters.values()]
        for i, members in enumerate(clusters.values()):
            dists = distances(members, centroids)
            is_nearest += list(dists[:, i] <= dists.min(axis=1))
    return float(np.mean(is_nearest))


def group_vectors_by_cluster(
    rows: list[dict], vectors: dict, cluster_col: str = "cid"
) -> dict[int, list[np.ndarray]]:
    return {
        cluster: [unit(vectors[row["doc_id"]]) for row in members]
        for cluster, members in group_rows(rows, cluster_col).items()
    }


def assert_duplicates_share_cluster(
    rows: list[dict], vectors: dict, cluster_col: str = "cid"
) -> None:
    cluster_counts = Counter(
        vector
        for vector, _ in {
            (vectors[r["doc_id"]].tobytes(), r[cluster_col]) for r in rows
        }
    )
    assert set(cluster_counts.values()) == {1}


def assert_valid_clustering(postings: list[dict], vectors: dict) -> None:
    """Assert that the postings form a well-trained index with the default number of clusters."""
    nlist = min(4096, -(-len(vectors) // 24))
    assert sorted(row["doc_id"] for row in postings) == sorted(vectors)
    cids, buckets = zip(*sorted({(row["cid"], row["cid_bucket"]) for row in postings}))
    assert len(set(cids)) == len(cids) >= 0.8 * nlist
    assert 0 <= cids[0] and cids[-1] < nlist
    assert (
        list(buckets) == sorted(buckets) and 0 <= buckets[0] <= buckets[-1] < nlist**0.5
    )
    assert_duplicates_share_cluster(postings, vectors)
    assert (
        nearest_centroid_agreement([group_vectors_by_cluster(postings, vectors)]) >= 0.8
    )


def assert_valid_split(rows: list[dict], vectors: dict, capacity: int) -> None:
    """Assert that each oversized leaf is split into a small number of compact subclusters.

    A subcluster may exceed `capacity` only if all of its vectors are duplicates.
    """
    split_leaves = []
    for members in group_rows(rows, "cid").values():
        subclusters = group_vectors_by_cluster(members, vectors, "piece")
        is_oversized = len(members) > capacity
        assert {row["was_split"] for row in members} == {is_oversized}
        assert sorted(subclusters) == list(range(len(subclusters)))
        assert len(subclusters) <= (
            4 * -(-len(members) // capacity) if is_oversized else 1
        )
        assert_duplicates_share_cluster(members, vectors, "piece")
        for subcluster in subclusters.values():
            assert len(subcluster) <= capacity or np.allclose(
                subcluster, subcluster[0], atol=1e-9
            )
        split_leaves += [subclusters] * is_oversized
    assert nearest_centroid_agreement(split_leaves) >= 0.75
