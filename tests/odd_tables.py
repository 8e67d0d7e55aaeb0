"""Small, fully synthetic versions of every input table, built to exercise edge cases.

IDs are sparse, negative or wider than 32 bits, and names need escaping. Several tables are skewed,
with one value in a third of their rows, and the manifests are corrupted in many different ways.
"""

import copy
import hashlib
import json
import math
import string
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DIMENSION = 384
START = datetime(2025, 3, 3, tzinfo=UTC)
EDITIONS = ["big", "big", "big", "Big", "a/b=c", "é %20+", "", "_hidden"]
WORDS = [a + b + c for a in "bdkmt" for b in "aeiou" for c in ("l", "rn", "sk")]

VECTOR_TYPE = pa.list_(pa.float32())
COLUMN_TYPES = {
    "embedding": VECTOR_TYPE,
    "centroid": VECTOR_TYPE,
    "weights": VECTOR_TYPE,
    "payload": pa.binary(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\u2003",
    "a" * 79,
    "a" * 80,
    "Head\n\n" + "b" * 80 + "\n\n" + "c" * 90,
    "a" * 40 + "\n\n" + "b" * 39,
    "Head\n" + "b" * 80,
    "Head\r\n \r\n" + "b" * 80,
    "Head\n\u00a0\n" + "b" * 80,
    "Head\n\u200b\n" + "b" * 80,
    "a" + " " * 100 + "b\n\n" + "c" * 85,
    "a" * 1599 + " bb",
    "a\u00a0\u2003\x1fb\u200bc \x85" * 30,
    "\U0001f600" * 1601,
    "Cafe\u0301s, [MASK] [mask] x[SEP]y 蕭潱 so\u00adft \ufffd İ ΟΔΟΣ $5+ \x0bbal\x1cbel "
    * 3,
    "bal " * 300,
    "bal " * 252,
]
EDGE_CASE_IDS = [
    None,
    "",
    "007",
    "7",
    "+8",
    "-9",
    "\u2003 10\n",
    "1.0",
    "1_000",
    "1 2",
    "٣",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "0" * 30 + "11",
]
INVALID_VECTORS = [
    None,
    [],
    [1.0] * (DIMENSION - 1),
    [1.0] * (DIMENSION + 1),
    [None] + [1.0] * (DIMENSION - 1),
    [None] * DIMENSION,
    [math.inf, None] + [1.0] * (DIMENSION - 2),
    [math.nan] + [1.0] * (DIMENSION - 1),
    [1.0] * (DIMENSION - 1) + [math.inf],
    [-math.inf] + [1.0] * (DIMENSION - 1),
    [0.0] * DIMENSION,
    [-0.0] * DIMENSION,
]


def write_edge_case_tables(folder: Path) -> None:
    rng = np.random.default_rng(7)
    tables = (
        _make_text_tables(rng)
        | _make_vector_tables(rng)
        | {"store_objects": _make_store_objects()}
    )
    for name, rows in tables.items():
        rows = [rows[i] for i in rng.permutation(len(rows))]
        columns = {
            key: pa.array([row[key] for row in rows], COLUMN_TYPES.get(key))
            for key in rows[0]
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet", row_group_size=40)


def _make_rows(column_names: str, values) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in values]


def _make_text_tables(rng: np.random.Generator) -> dict[str, list[dict]]:
    def make_text(num_words: int) -> str:
        topic_start = rng.integers(0, len(WORDS) - 15)
        return " ".join(rng.choice(WORDS[topic_start : topic_start + 15], num_words))

    stub = make_text(25)
    bodies = (
        EDGE_CASE_TEXTS
        + [stub] * 40
        + [f"Intro\n\n{make_text(30)}\n\nMore" for _ in range(62)]
    )
    titles = [None, " ", "Stub", "\tBal  Dorn "] + [
        make_text(2).title() for _ in range(19)
    ]
    articles = [
        (
            (i - 30) * 3**25,
            EDITIONS[i % 8],
            f"{EDITIONS[i % 8]}/part {i % 2}.parquet",
            EDGE_CASE_IDS[i - 70] if 70 <= i < 70 + len(EDGE_CASE_IDS) else str(i % 90),
            titles[(i + 4) % len(titles)],
            None if i % 11 == 0 else f" https://example.org/{i}",
            body,
        )
        for i, body in enumerate(bodies)
    ]

    leads = EDGE_CASE_TEXTS[-4:] + [stub] * 30 + [make_text(30) for _ in range(56)]
    documents = [
        (
            (i - 5) * 2**31,
            1 if i % 3 == 0 else i // 2,
            "Stub" if lead == stub else titles[3 + i % 20].strip(),
            lead,
            f"https://example.org/{i}",
        )
        for i, lead in enumerate(leads)
    ]

    unchanged_doc = documents[40]
    moved_doc = documents[44]
    edits = [(1, "upsert", "Hot", None, make_text(30)) for _ in range(8)] + [
        (None, "upsert", "Lost", "u", make_text(30)),
        (
            unchanged_doc[1],
            "upsert",
            unchanged_doc[2],
            unchanged_doc[4],
            unchanged_doc[3],
        ),
        (moved_doc[1], "upsert", moved_doc[2], "moved", moved_doc[3]),
        (44, "delete", None, None, None),
        (5, "upsert", "Short", "u", "too short"),
        (7, "delete", None, None, None),
        (7, "upsert", "Back", "u", make_text(30)),
        (2**40, "upsert", "New", "u", make_text(30)),
        (-3, "upsert", "New too", None, stub),
        (900, "delete", None, None, None),
        (901, "upsert", None, "u", make_text(30)),
    ]
    changes = [
        (
            i,
            START + timedelta(seconds=(i * 7) % 4),
            change_type,
            page_id,
            title,
            url,
            text,
        )
        for i, (page_id, change_type, title, url, text) in enumerate(edits)
    ]

    query_texts = [
        None,
        "",
        "\u2003\x1f",
        "\u200b",
        "BAL  Dórn",
        "bal dorn",
        "bal " * 400,
        "???",
    ]
    query_texts += ["Stub " + stub] * 20 + [make_text(3) for _ in range(32)]
    requests = [
        (
            i * 2**33,
            None if i % 13 == 0 else START - timedelta(30_000 * (i == 5), 400 * i),
            text,
            [documents[8][0], None, 12345, documents[i][0]][i % 4],
        )
        for i, text in enumerate(query_texts)
    ]

    letters = list(string.ascii_lowercase)
    vocabulary = [
        *WORDS,
        "[SEP]",
        "[UNK]",
        "[PAD]",
        "[CLS]",
        "[MASK]",
        "cafe",
        ",",
        "[",
        "蕭",
        "σ",
    ]
    vocabulary += letters + [f"##{letter}" for letter in letters]
    tokens = [
        (i * 2**30 - 5, token, rng.normal(size=DIMENSION) / 20)
        for i, token in enumerate(vocabulary)
    ]
    weights = {token: np.float32(values).astype(float) for _, token, values in tokens}
    expected = weights["[CLS]"] + weights["bal"] + weights["[SEP]"]
    expected /= np.linalg.norm(expected)
    recorded_vectors = [
        list(expected + 0.001),
        list(expected - 0.003),
        [*expected, 0.0],
        *INVALID_VECTORS,
    ]

    return {
        "articles": _make_rows(
            "source_order edition shard id title url text", articles
        ),
        "live_documents": _make_rows("doc_id page_id title text url", documents),
        "article_changes": _make_rows(
            "change_id changed_at change_type page_id title url text",
            changes + changes[::3],
        ),
        "search_requests": _make_rows(
            "request_id requested_at query_text opened_doc_id",
            requests + requests[::4] * 2,
        ),
        "model_tokens": _make_rows("token_id token weights", tokens),
        "parity_probes": _make_rows(
            "probe_id text recorded max_absolute_error",
            [
                (i, "Bal", recorded, 0.002)
                for i, recorded in enumerate(recorded_vectors)
            ],
        ),
        "documents": _make_rows(
            "doc_id text source", [(a[0], a[6], a[4]) for a in articles]
        ),
        "benchmark": _make_rows(
            "item_id text", enumerate(["", stub, make_text(5), make_text(300)])
        ),
    }


def _make_vector_tables(rng: np.random.Generator) -> dict[str, list[dict]]:
    def add_noise(vector: np.ndarray, stddev: float) -> np.ndarray:
        return vector + stddev * rng.normal(size=len(vector))

    root_ids = [3, 4, 10, 77, 1_234_567, 2**33]
    roots = [(root_id, rng.normal(size=DIMENSION)) for root_id in root_ids]
    leaves = [
        (2**32 * i + leaf, root_id, add_noise(centroid, 0.6))
        for i, (root_id, centroid) in enumerate(roots)
        for leaf in range([1, 12, 9, 14, 6, 8][i])
    ]
    leaves[5] = (*leaves[5][:2], leaves[4][2])
    leaves[20] = (*leaves[20][:2], leaves[4][2])

    def sample_vectors(count: int) -> list[np.ndarray]:
        return [add_noise(leaves[rng.integers(0, 40)][2], 0.7) for _ in range(count)]

    duplicate = add_noise(leaves[4][2], 0.3)
    edge_cases = [
        duplicate * 4,
        duplicate * 1e-30,
        duplicate * 1e30,
        np.full(DIMENSION, -0.5),
        -duplicate,
    ]
    dense_cluster = [add_noise(leaves[4][2], 0.3) for _ in range(45)]
    vectors = [
        *INVALID_VECTORS,
        *edge_cases,
        *[duplicate] * 100,
        *dense_cluster,
        *sample_vectors(140),
    ]
    editions = [
        "broken",
        *(EDITIONS[i % 8] for i in range(len(vectors) - 3)),
        "two",
        "two",
    ]
    queries = [*INVALID_VECTORS, *edge_cases, *[duplicate] * 15, *sample_vectors(30)]
    query_editions = [None, "big", "two", "a/b=c", "unknown", None, "", "broken", "Big"]
    low_dim_vectors = [
        None,
        [0.0] * 64,
        [1.0] * 63,
        *[np.ones(64)] * 30,
        *rng.normal(size=(70, 64)),
    ]
    return {
        "root_centroids": _make_rows("root_id centroid", roots),
        "leaf_centroids": _make_rows("cid root_id centroid", leaves),
        "doc_vectors": _make_rows(
            "doc_id edition embedding",
            [
                ((n - 9) * 2**31 + (n > 99) * n, editions[n], v)
                for n, v in enumerate(vectors)
            ],
        ),
        "query_vectors": _make_rows(
            "query_id edition embedding",
            [(-n, query_editions[n % 9], v) for n, v in enumerate(queries)],
        ),
        "eval_queries": _make_rows(
            "query_id embedding", enumerate([duplicate, *sample_vectors(11)])
        ),
        "embeddings": _make_rows("vec_id embedding", enumerate(low_dim_vectors)),
    }


def _make_manifest_entry(path: str, content: bytes) -> dict:
    return {
        "path": path,
        "size": len(content),
        "sha256": hashlib.sha256(content).hexdigest(),
    }


def make_valid_release(source_content: str = "") -> dict:
    """Return a consistent release's file contents by path, with JSON files left unserialized."""
    parts = [
        f"ivf_postings/cid_bucket=00000{bucket}/part é.parquet" for bucket in (0, 1)
    ]
    index = {
        "roots.parquet": b"roots",
        "centroids.parquet": b"",
        parts[0]: b"a",
        parts[1]: b"bb",
    }
    key = {"name": "doc_id", "type": "long"}
    model = {
        "onnx-file": "onnx/w.onnx",
        "onnx-sha256": _make_manifest_entry("", b"w")["sha256"],
    }
    model |= {
        "dimension": 384,
        "parity-probe": {"vector": [0.5, 1e-05, -0.0, 100.0], "text": 'é"1'},
    }
    manifest = {
        "format-version": 1,
        "package-uuid": "same-everywhere",
        "index": {"metric": "cosine", "posting-encoding": "lvq8", "dimension": 384}
        | {"nlist": 4096, "ntotal": 2**33, "source-key-fields": [dict(key)]},
        "hierarchy": {"root-count": 2, "cid-offsets": [0, 100, 4096]}
        | {"roots": _make_manifest_entry("roots.parquet", b"roots")}
        | {"centroids": _make_manifest_entry("centroids.parquet", b"")},
        "postings": {
            "files": [
                _make_manifest_entry(path, index[path])
                | {
                    "cid-bucket": n,
                    "min-cid": 100 * n,
                    "max-cid": 100 * n + 99,
                    "rows": 2**32,
                }
                for n, path in enumerate(parts)
            ]
        },
    }
    source = {"rows": 2**33, "key": key, "embedding": copy.deepcopy(model)}
    return {f"index/{path}": content for path, content in index.items()} | {
        "documents.parquet": source_content.encode(),
        "models/encoder/onnx/w.onnx": b"w",
        "model.json": model,
        "source-manifest.json": source
        | {
            "object": _make_manifest_entry("documents.parquet", source_content.encode())
        },
        "index/manifest.json": manifest,
        "index/ivf_postings/manifest.json": {"format-version": 1},
    }


def _make_store_objects() -> list[dict]:
    manifest = "index/manifest.json"
    source = "source-manifest.json"
    missing = object()
    manifest_bytes = json.dumps(make_valid_release()[manifest]).encode()
    first_entry = make_valid_release()[manifest]["postings"]["files"][0]
    reformatted_model = json.dumps(make_valid_release()["model.json"]).replace(
        "1e-05", "0.000010"
    )
    mutation_cases = [
        [],
        [(manifest, missing)],
        [(manifest, manifest_bytes[:-1])],
        [(manifest, manifest_bytes + b" trailing")],
        [(manifest, manifest_bytes + b',"x"')],
        [(manifest, b"[" + manifest_bytes + b"]")],
        [(manifest, manifest_bytes.replace(b"same", b"\xff"))],
        [(manifest, b"")],
        [(manifest, b"null")],
        [(manifest, "format-version", "1")],
        [(manifest, "format-version", True)],
        [(manifest, "format-version", 1.0), (manifest, "package-uuid", None)],
        [(manifest, "package-uuid", missing)],
        [(manifest, "package-uuid", 5), (manifest, "index", "metric", 5)],
        [(manifest, "index", "nlist", "4096"), (manifest, "index", "metric", "Cosine")],
        [(manifest, "index", "nlist", 4096.0), (manifest, "index", "dimension", 384.5)],
        [(manifest, "index", "extra", None), (manifest, "index", "ntotal", missing)],
        [(manifest, "index", "source-key-fields", 0, "nullable", False)],
        [(manifest, "index", [1])],
        [
            (manifest, "index", missing),
            (manifest, "hierarchy", missing),
            (manifest, "postings", missing),
        ],
        [(manifest, "postings", "files", [])],
        [(manifest, "postings", "files", missing)],
        [(manifest, "postings", "files", [first_entry, first_entry, first_entry])],
        [
            (
                manifest,
                "postings",
                "files",
                [first_entry, first_entry, first_entry | {"size": 9}],
            )
        ],
        [(manifest, "postings", "files", 0, "path", missing)],
        [(manifest, "postings", "files", 0, "sha256", missing)],
        [(manifest, "postings", "files", 1, "rows", missing)],
        [(manifest, "postings", "files", 0, "max-cid", 100)],
        [(manifest, "postings", "files", 1, "cid-bucket", -1)],
        [(manifest, "postings", "files", 1, "cid-bucket", 2**31 - 1)],
        [(manifest, "hierarchy", "roots", "path", "../documents.parquet")],
        [(manifest, "hierarchy", "cid-offsets", [0, 0, 4096])],
        [(manifest, "hierarchy", "cid-offsets", [0, None, 4096])],
        [(manifest, "hierarchy", "cid-offsets", [])],
        [("index/roots.parquet", missing)],
        [("index/roots.parquet", b"ROOTS"), ("documents.parquet", b"other")],
        [
            ("index/.crc", b""),
            ("index/_SUCCESS", b""),
            ("index/old-manifest.json", manifest_bytes),
        ],
        [
            ("index.old/manifest.json", manifest_bytes),
            ("manifest.json", manifest_bytes),
        ],
        [
            ("index/ivf_postings/manifest.json", missing),
            ("models/encoder/onnx/w.onnx", b"x"),
        ],
        [(source, missing)],
        [(source, b"{")],
        [(source, "rows", str(2**33)), (source, "object", missing)],
        [
            (
                "model.json",
                reformatted_model.replace("100.0", "1e2").replace("-0.0", "0").encode(),
            )
        ],
        [("model.json", "parity-probe", "vector", 1, 2e-05)],
        [("model.json", missing)],
    ]
    rows = []
    for case_index, mutations in enumerate(mutation_cases):
        files = make_valid_release(f"documents {case_index // 6}")
        for *parent_keys, leaf_key, value in mutations:
            parent = files
            for key in parent_keys:
                parent = parent[key]
            parent[leaf_key] = value
            if value is missing:
                del parent[leaf_key]
        site = "busy" if case_index % 3 == 0 else f"site {case_index // 3}"
        for i, (name, content) in enumerate(files.items()):
            if not isinstance(content, bytes):
                json_options = (
                    {"indent": 2, "sort_keys": True} if (case_index + i) % 2 else {}
                )
                content = json.dumps(
                    content, ensure_ascii=bool(json_options), **json_options
                ).encode()
            modified_at = START + timedelta(minutes=(case_index + i * 5) % 11)
            rows.append((f"{site}/r{case_index}/{name}", modified_at, content))
    return _make_rows("file_path modified_at payload", rows)
