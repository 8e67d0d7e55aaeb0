"""Test every built-in job on empty tables and on rows where all non-key columns are null."""

import hashlib

import pytest

from nearlake.llm import queries, tables

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()

RESULTS_FOR_NULL = {
    queries.bpe_round_trip: {
        "n_tokens": 0,
        "ids_sha256": EMPTY_SHA256,
        "decoded_sha256": EMPTY_SHA256,
    },
    queries.predict_languages: {"lang_pred": "und", "score": 0},
    queries.top_inner_products: None,
    queries.jaccard_components: {"n_shingles": 0},
    queries.score_toxicity: {"score": 0, "predicted": 0},
    queries.archive_pages: {"payload_bytes": 0},
    queries.balance_sources: {"size": 0, "source_size": 0, "target": 0, "taken": 0},
    queries.find_personal_data: {
        "n_email": 0,
        "base_sha256": EMPTY_SHA256,
        "spans": "",
    },
    queries.cut_repeated_passages: {
        "n_removed": 0,
        "n_spans": 0,
        "kept_sha256": EMPTY_SHA256,
    },
}


@pytest.fixture(scope="module", params=[0, 3], ids=["empty", "null"])
def blank_tables(request, spark, tmp_path_factory):
    """Write every table with no rows or key-only rows, and return the directory and the keys."""
    folder = tmp_path_factory.mktemp("blank")
    keys = list(range(request.param))
    for name, schema in tables.SCHEMAS.items():
        rows = [(key, *[None] * schema.count(",")) for key in keys]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder), keys


@pytest.mark.parametrize("job", RESULTS_FOR_NULL, ids=lambda job: job.__name__)
def test_job_handles_empty_and_null_input(spark, blank_tables, job):
    (folder, keys), expected = blank_tables, RESULTS_FOR_NULL[job]
    rows = job(spark, folder).collect()
    assert sorted(row[0] for row in rows) == (keys if expected else [])
    assert all(expected.items() <= row.asDict().items() for row in rows)
