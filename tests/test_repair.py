import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from nearlake.plans import repair
from nearlake.queries import indexes
from nearlake.sources.tables import SCHEMAS
from tests.brute_force import (
    ReferenceTables,
    assert_rows_equal,
    encode,
    select_fields,
    collect_rows,
)
from tests.conftest import data_folder
from tests.helpers import make_clustered_vectors, make_vector_df

MATRIX = make_clustered_vectors(4, 12, noise=0.1)


def _make_df(spark, name, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows), SCHEMAS[name])


def test_repair_keeps_only_valid_postings(spark, folder):
    leaves = [
        {"cid": n, "cid_bucket": n // 2} | encode(MATRIX[12 * n]) for n in range(4)
    ]
    files = [
        {
            "file_id": n,
            "cid_bucket": bucket,
            "row_count": 0,
            "min_cid": min_cid,
            "max_cid": max_cid,
        }
        for n, (bucket, min_cid, max_cid) in enumerate(
            [(0, 0, 1), (1, 2, 3), (0, 1, 1)]
        )
    ]
    valid_postings = [
        {"posting_id": 100 + n, "file_id": n // 24, "doc_id": n, "cid": n // 12}
        | encode(vector)
        for n, vector in enumerate(MATRIX + 0.001)
    ]
    # Inject a different kind of corruption into each of the first few postings.
    faults = [{"file_id": 9}, {"file_id": 1}, {"file_id": 2}, {"cid": None}, {"cid": 1}]
    faults += [
        {"code": None},
        {"code": b"cut"},
        {"lo": np.nan},
        {"scale": 0.0},
        {"doc_id": 99},
    ]
    faults += [encode(MATRIX[11])]
    stored = [
        row | fault for row, fault in zip(valid_postings, faults)
    ] + valid_postings[len(faults) :]
    stored += [
        valid_postings[20] | {"posting_id": 500},
        valid_postings[21] | {"posting_id": 5, "cid": 0},
    ]

    stored_dfs = map(
        _make_df, [spark] * 3, ["stored_postings", "stored_files"], [stored, files]
    )
    encoded_leaves_df = _make_df(spark, "stored_leaves", leaves)
    result = repair.repair_index(
        *stored_dfs, encoded_leaves_df, make_vector_df(spark, MATRIX), folder
    )

    assert dict(result.kept.collect()) == {n: 100 + n for n in range(len(faults), 48)}
    expected = [
        {"doc_id": n, "cid": n // 12, "cid_bucket": n // 24}
        | (
            encode(MATRIX[n])
            if n < len(faults)
            else select_fields(row, "lo scale code")
        )
        for n, row in enumerate(valid_postings)
    ]
    assert_rows_equal(result.index.postings(), expected, "doc_id")
    assert collect_rows(result.index.leaves()) == collect_rows(encoded_leaves_df)


def test_repair_job_encodes_every_valid_vector_within_tolerance(spark):
    tables = ReferenceTables(data_folder("sf0.01"))
    vectors = tables.usable("doc_vectors")
    rows = collect_rows(indexes.repair_index(spark, tables.folder))
    stored = pq.read_table(f"{tables.folder}/stored_postings.parquet").to_pylist()
    stored = {
        row["posting_id"]: select_fields(row, "doc_id cid lo scale code")
        for row in stored
    }
    assert sorted(row["doc_id"] for row in rows) == list(vectors)
    assert 0.8 < np.mean([row["kept_posting_id"] is not None for row in rows]) < 1
    for row in rows:
        decoded = row["lo"] + row["scale"] * np.frombuffer(row["code"], np.uint8)
        assert (
            np.abs(decoded - vectors[row["doc_id"]]).max() <= row["scale"] / 2 + 0.002
        )
        assert stored.get(row["kept_posting_id"], {}).items() <= row.items()
