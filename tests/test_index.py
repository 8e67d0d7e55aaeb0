"""Writing, opening, reusing, refreshing and merging index packages."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from nearlake import storage
from nearlake.errors import (
    InvalidOptionError,
    CheckFailed,
    ArtifactMismatchError,
    OutputExistsError,
)
from nearlake.operators.index_audit import audit_index
from nearlake.operators.search import calibrate, search_index
from nearlake.plans import editions, indexing
from nearlake.plans.searching import vector_search
from nearlake.sources.editions import open_edition_indexes
from nearlake.sources.index import open_index, write_index
from nearlake.sources.postings import prune_files_by_cluster, write_postings
from tests.brute_force import (
    assert_rows_equal,
    check_hits,
    distances,
    collect_rows,
    unit,
)
from tests.helpers import make_clustered_vectors, snapshot_files, make_vector_df

MATRIX = make_clustered_vectors(12, 50)


@pytest.fixture(scope="module")
def stored(table, codebook, tmp_path_factory):
    return indexing.index_with_codebook(
        table("doc_vectors"), codebook, str(tmp_path_factory.mktemp("i"))
    )


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    make_vector_df(spark, MATRIX).createOrReplaceTempView("planted")
    return indexing.create_index(
        "planted", str(tmp_path_factory.mktemp("i")), dimension=16
    )


def _copy_index(index, folder: str, leave_out: str = "", **manifest_overrides) -> str:
    for entry in index.files:
        if entry["path"] != leave_out:
            storage.write_bytes(
                f"{folder}/{entry['path']}",
                storage.read_bytes(index.path(entry["path"])),
            )
    storage.write_json(f"{folder}/manifest.json", index.manifest | manifest_overrides)
    return f"{folder}/manifest.json"


def test_manifest_entries_match_written_files(stored):
    for entry in stored.files:
        content = storage.read_bytes(stored.path(entry["path"]))
        assert storage.digest([content]).items() <= entry.items()
    for entry in stored.posting_files.files:
        parquet_file = pq.ParquetFile(stored.path(entry["path"]))
        cids = parquet_file.read()["cid"].to_pylist()
        assert cids == sorted(cids)
        assert parquet_file.schema.names == ["doc_id", "cid", "lo", "scale", "code"]
        assert (entry["min-cid"], entry["max-cid"], entry["rows"]) == (
            cids[0],
            cids[-1],
            len(cids),
        )
        assert f"/cid_bucket={entry['cid-bucket']:06d}/" in entry["path"]
        assert parquet_file.metadata.row_group(0).column(4).compression == "ZSTD"


def test_invalid_vectors_are_quarantined_or_raise_in_strict_mode(
    spark, table, stored, folder
):
    assert (spark.read.parquet(stored.path("quarantine")).count(), stored.ntotal) == (
        12,
        290,
    )
    with pytest.raises(CheckFailed, match="unusable"):
        indexing.create_index(table("doc_vectors"), folder, strict=True)
    assert not storage.exists(folder)


def test_hot_cluster_is_split_by_target_file_size(stored, folder):
    written = write_postings(
        stored.postings(), folder, stored.codebook, ["doc_id"], target_file_bytes=8000
    )
    assert (
        written.cluster_rows.max() > 100
        and max(entry["rows"] for entry in written.files) <= 20
    )


def test_relocated_index_opens_and_ignores_unlisted_files(spark, stored, folder):
    manifest_path = _copy_index(stored, folder)
    path = stored.posting_files.files[0]["path"]
    storage.write_bytes(
        f"{folder}/{path}.copy.parquet", storage.read_bytes(f"{folder}/{path}")
    )
    storage.write_bytes(f"{folder}/{path}.junk.parquet", b"junk")
    assert_rows_equal(
        open_index(spark, manifest_path).postings(),
        collect_rows(stored.postings()),
        "doc_id",
    )


def test_open_rejects_incomplete_or_incompatible_index(spark, stored, folder):
    with pytest.raises(CheckFailed, match="format version 2"):
        open_index(spark, _copy_index(stored, f"{folder}/a", **{"format-version": 2}))
    with pytest.raises(CheckFailed, match="absent"):
        open_index(
            spark,
            _copy_index(stored, f"{folder}/b", leave_out=stored.files[-1]["path"]),
        )
    with pytest.raises(ArtifactMismatchError, match="another codebook"):
        open_index(
            spark,
            stored.manifest_path,
            replace(stored.codebook, leaves=-stored.codebook.leaves),
        )


def test_postings_prunes_files_by_cluster(stored):
    entry = stored.posting_files.files[1]
    pruned_df = stored.postings([entry["min-cid"]])
    assert [Path(uri).name for uri in pruned_df.inputFiles()] == [
        Path(entry["path"]).name
    ]
    assert pruned_df.select("cid").distinct().collect() == [(entry["min-cid"],)]
    assert stored.postings([]).count() == 0


def test_matching_index_is_reused_without_rewriting(trained):
    folder = storage.parent(trained.manifest_path)
    before = snapshot_files(folder)
    reused = indexing.create_index("planted", folder, dimension=16)
    assert (
        reused.manifest == json.loads(json.dumps(trained.manifest))
        and snapshot_files(folder) == before
    )


@pytest.mark.parametrize(
    "source, options, field",
    [
        ("planted", {"nlist": 24}, "nlist"),
        ("planted", {"model": {"dimension": 16}}, "model"),
        ("planted WHERE doc_id > 0", {}, "ntotal"),
        (
            "(SELECT int(doc_id) doc_id, embedding FROM planted)",
            {},
            "source-key-fields",
        ),
        (
            "(SELECT doc_id, slice(embedding, 1, 8) embedding FROM planted)",
            {"dimension": 8},
            "dimension",
        ),
    ],
)
def test_index_with_mismatched_settings_is_not_reused(
    spark, trained, source, options, field
):
    vectors = spark.sql(f"SELECT * FROM {source}")
    folder = storage.parent(trained.manifest_path)
    with pytest.raises(ArtifactMismatchError, match=rf"\['{field}'\]"):
        indexing.create_index(vectors, folder, **{"dimension": 16} | options)


@pytest.mark.parametrize(
    "options", [{"nlist": 0}, {"nlist": 601}, {"key": []}, {"key": "doc_id"}]
)
def test_invalid_options_raise_without_writing_manifest(spark, folder, options):
    with pytest.raises(InvalidOptionError):
        indexing.create_index(
            make_vector_df(spark, MATRIX), folder, dimension=16, **options
        )
    assert not storage.exists(f"{folder}/manifest.json")


def test_write_index_recovers_from_partial_write_but_rejects_overwrite(stored, folder):
    write_postings(stored.postings(), folder, stored.codebook, ["doc_id"])
    storage.write_bytes(f"{folder}/roots.parquet", b"half")
    write_index(stored.postings(), folder, stored.codebook)
    reopened = open_index(stored.spark, folder)
    assert (reopened.postings().count(), reopened.roots().count()) == (stored.ntotal, 6)
    with pytest.raises(OutputExistsError):
        write_index(stored.postings(), folder, stored.codebook)


def test_composite_key_breaks_ties_in_column_order(spark, folder):
    vectors = make_vector_df(
        spark,
        np.repeat(make_clustered_vectors(5, 1), 4, axis=0),
        "n",
        name=list("baéa") * 5,
    )
    index = indexing.create_index(
        vectors, folder, key=["name", "n"], nlist=2, dimension=16
    )
    hits = search_index(
        index,
        make_vector_df(spark, make_clustered_vectors(5, 1)[:1], "query_id"),
        2,
        k=4,
    )
    ranked = hits.orderBy("rank").select("name", "n")
    assert ranked.collect() == [("a", 1), ("a", 3), ("b", 0), ("é", 2)]


def test_calibration_generalizes_to_held_out_queries(spark, trained):
    points = np.float32(MATRIX + np.random.default_rng(5).normal(0, 0.3, MATRIX.shape))
    queries = make_vector_df(spark, points, "query_id")
    probing = calibrate(trained, queries.filter("query_id % 2 = 0"), recall=0.95)
    hits = collect_rows(
        search_index(trained, queries.filter("query_id % 2 = 1"), probing)
    )
    held_out = dict(list(enumerate(points))[1::2])
    assert (
        np.mean(check_hits(hits, held_out, dict(enumerate(MATRIX)), "query_id doc_id"))
        >= 0.93
    )
    assert np.mean([hit["probes"] for hit in hits]) < trained.codebook.nlist / 4


def test_strict_search_rejects_query_with_wrong_dimension(spark, trained):
    queries = make_vector_df(
        spark, make_clustered_vectors(1, 2, dimension=8), "query_id"
    )
    with pytest.raises(CheckFailed, match="wrong_dimension"):
        vector_search(trained, queries, strict=True)


def test_refresh_writes_new_package_and_preserves_original(spark, trained, folder):
    before = snapshot_files(storage.parent(trained.manifest_path))
    rows = [(0, None), (1, MATRIX[599].tolist()), (600, MATRIX[599].tolist())]
    change_set = spark.createDataFrame(rows, "doc_id bigint, embedding array<float>")
    with pytest.raises(CheckFailed, match="600 rows instead of 601"):
        indexing.refresh_index(trained, change_set, folder, expected_rows=601)

    refreshed = indexing.refresh_index(trained, change_set, folder, expected_rows=600)
    old_rows = collect_rows(trained.postings().orderBy("doc_id"))
    assert_rows_equal(
        refreshed.postings(),
        old_rows[2:] + [old_rows[599] | {"doc_id": n} for n in (1, 600)],
        "doc_id",
    )
    assert refreshed.manifest["package-uuid"] != trained.manifest["package-uuid"]
    assert snapshot_files(storage.parent(trained.manifest_path)) == before


def test_compaction_keeps_latest_postings_and_rejects_mixed_codebooks(
    spark, trained, stored, folder
):
    updates = make_vector_df(spark, MATRIX[:-4:-1])
    new_segment = indexing.index_with_codebook(
        updates, trained.codebook, f"{folder}/later"
    )
    merged = indexing.compact_segments(
        [trained, new_segment], f"{folder}/all", spark.range(5).toDF("doc_id")
    )
    expected = collect_rows(new_segment.postings()) + collect_rows(
        trained.postings().filter("doc_id IN (3, 4)")
    )
    assert_rows_equal(merged.postings(), expected, "doc_id")
    with pytest.raises(ArtifactMismatchError, match="another codebook"):
        indexing.compact_segments([trained, stored], f"{folder}/mixed")


def test_audit_detects_each_corruption_type(spark, trained, folder):
    postings = trained.postings()
    wrong_bucket = when(col("doc_id") == 10, 99).otherwise(col("cid_bucket"))
    corrupted_df = postings.filter("doc_id > 1").union(
        postings.filter("doc_id IN (7, 8, 9)")
    )
    index = write_index(
        corrupted_df.withColumn("cid_bucket", wrong_bucket), folder, trained.codebook
    )
    Path(index.path("roots.parquet")).write_bytes(
        b"deliberately overwritten by this test"
    )
    index.settings["ntotal"] -= 6

    modified_vectors = MATRIX[:596].copy()
    modified_vectors[20:25, 0] += 0.1
    fault_counts = dict(
        audit_index(index, make_vector_df(spark, modified_vectors))
        .select("check_name", "faults")
        .collect()
    )
    assert fault_counts == {
        "altered_file": 1,
        "wrong_bucket": 1,
        "vector_without_posting": 2,
        "repeated_key": 3,
        "posting_without_vector": 4,
        "stale_code": 5,
        "ntotal": 6,
    }


def test_edition_indexes_support_resume_standalone_open_and_batched_search(
    spark, folder
):
    edition_names = ["big"] * 3 + ["a/b", "A/b", ""]
    vectors = make_vector_df(spark, MATRIX, edition=edition_names * 100)
    editions.index_per_edition(vectors.filter("edition = 'a/b'"), folder, dimension=16)
    before = {
        path: file for path, file in snapshot_files(folder).items() if "index=" in path
    }
    editions.index_per_edition(vectors, folder, dimension=16, wave_leaves=10)
    assert before.items() <= snapshot_files(folder).items()

    with pytest.raises(ArtifactMismatchError, match="dimension"):
        editions.index_per_edition(vectors, folder, dimension=8)

    indexes = open_edition_indexes(spark, folder)
    nlists = {row.edition: row.nlist for row in indexes.catalog().collect()}
    assert nlists == {"big": 13, "a/b": 5, "A/b": 5, "": 5}
    standalone_index = open_index(spark, indexes.members["a/b"].manifest_path)
    assert standalone_index.key == ["edition", "doc_id"]
    keys = standalone_index.postings().select(*standalone_index.key)
    assert sorted(keys.collect()) == [("a/b", n) for n in range(3, 600, 6)]

    queries = make_vector_df(spark, MATRIX[::20], "query_id").withColumn(
        "edition", lit(None).cast("string")
    )
    hits = collect_rows(
        editions.search_edition_indexes(indexes, queries, wave_leaves=15)
    )
    recalls = check_hits(
        hits, dict(enumerate(MATRIX[::20])), dict(enumerate(MATRIX)), "query_id doc_id"
    )
    assert np.mean(recalls) >= 0.9


def test_probe_count_stays_bounded_with_many_near_duplicates(spark, folder):
    matrix = np.vstack(
        [
            make_clustered_vectors(1, 2400, 64, noise=0.01, seed=9),
            make_clustered_vectors(100, 24, 64),
        ]
    )
    index = indexing.create_index(make_vector_df(spark, matrix), folder, dimension=64)
    queries = make_vector_df(spark, matrix[::12], "query_id")
    hits = collect_rows(search_index(index, queries, calibrate(index, queries)))
    recalls = check_hits(
        hits, dict(enumerate(matrix[::12])), dict(enumerate(matrix)), "query_id doc_id"
    )
    assert np.mean(recalls) >= 0.97 and max(hit["probes"] for hit in hits) <= 10


def test_describe_leaves_includes_empty_leaves(stored):
    leaves = stored.describe_leaves().orderBy("cid").collect()
    assert [
        leaf.postings for leaf in leaves
    ] == stored.posting_files.cluster_rows.tolist()
    assert {leaf.min_doc_id for leaf in leaves if leaf.postings == 0} == {None}


def test_corpus_without_valid_vectors_returns_no_hits(table, folder):
    null_vectors = table("doc_vectors").filter("embedding IS NULL")
    queries = table("query_vectors")
    with pytest.raises(InvalidOptionError):
        indexing.create_index(null_vectors, f"{folder}/refused")
    index = indexing.create_index(null_vectors, f"{folder}/empty", allow_empty=True)
    assert vector_search(index, queries, calibrate(index, queries)).count() == 0
    indexes = editions.index_per_edition(null_vectors, f"{folder}/editions")
    assert editions.search_edition_indexes(indexes, queries).count() == 0


@pytest.mark.parametrize("nlist", [1025, 4097])
def test_large_nlist_preserves_cluster_quality_and_exact_assignment(
    spark, folder, nlist
):
    matrix = np.float32(np.random.default_rng(nlist).normal(size=(4 * nlist, 16)))
    index = indexing.create_index(
        make_vector_df(spark, matrix), folder, nlist=nlist, dimension=16
    )
    postings = collect_rows(index.postings().orderBy("doc_id"))
    codebook = index.codebook
    chunks = np.array_split(matrix, 16)
    assignments = np.concatenate(
        [distances(chunk, codebook.leaves).argmin(axis=1) for chunk in chunks]
    )
    assert [row["cid"] for row in postings] == assignments.tolist()
    assert len(set(assignments)) >= 0.8 * nlist and len(codebook.roots) <= np.ceil(
        nlist**0.5
    )
    sums = np.zeros_like(codebook.leaves)
    np.add.at(sums, assignments, unit(matrix))
    used_cids = np.unique(assignments)
    nearest_mean = np.concatenate(
        [distances(chunk, sums[used_cids]).argmin(axis=1) for chunk in chunks]
    )
    assert np.mean(used_cids[nearest_mean] == assignments) >= 0.8


def test_build_does_not_cache_full_vector_table(spark, folder, monkeypatch):
    dataframe_cls = type(spark.range(0))
    row_counts = []
    persist = dataframe_cls.persist

    def spy_persist(df):
        if {"_vector", "_value", "embedding"} & set(df.columns):
            row_counts.append(df.count())
        return persist(df)

    monkeypatch.setattr(dataframe_cls, "persist", spy_persist)
    indexing.create_index(make_vector_df(spark, MATRIX), folder, nlist=2, dimension=16)
    assert max(row_counts) < len(MATRIX) / 4


def test_adaptive_probe_depth_is_independent_of_other_queries(spark, folder):
    rng = np.random.default_rng(3)
    matrix = np.vstack(
        [rng.normal(size=(2000, 64)), make_clustered_vectors(20, 24, 64)]
    ).astype(np.float32)
    index = indexing.create_index(make_vector_df(spark, matrix), folder, dimension=64)
    points = matrix[::40]
    queries = make_vector_df(spark, points, "query_id")
    hits = collect_rows(search_index(index, queries))
    recalls = check_hits(
        hits, dict(enumerate(points)), dict(enumerate(matrix)), "query_id doc_id"
    )
    assert np.mean(recalls) >= 0.95 and len({hit["probes"] for hit in hits}) > 1
    for query_id in (0, len(points) - 1):
        single_query_hits = search_index(
            index, queries.filter(col("query_id") == query_id)
        )
        assert_rows_equal(
            single_query_hits,
            [hit for hit in hits if hit["query_id"] == query_id],
            "rank",
        )


def test_search_skips_files_of_unprobed_leaves(spark, folder):
    matrix = make_clustered_vectors(200, 24, 64, noise=0.1)
    index = indexing.create_index(make_vector_df(spark, matrix), folder, dimension=64)
    probed_cids = np.sort(
        np.argsort(distances(matrix[0], index.codebook.leaves), kind="stable")[:15]
    )
    entries = index.posting_files.files
    unprobed_paths = {entry["path"] for entry in entries} - set(
        prune_files_by_cluster(entries, probed_cids)
    )
    for path in unprobed_paths:
        Path(index.path(path)).write_bytes(b"deliberately overwritten by this test")
    hits = vector_search(
        open_index(spark, folder), make_vector_df(spark, matrix[:1], "query_id")
    )
    assert (
        len(unprobed_paths) >= 3
        and [row.doc_id < 24 for row in hits.collect()] == [True] * 10
    )


def test_refreshing_one_document_rewrites_only_its_file(spark, trained, folder):
    original = open_index(spark, _copy_index(trained, folder))
    before = snapshot_files(folder)
    refreshed = indexing.refresh_index(original, make_vector_df(spark, MATRIX[:1] * 2))
    old, new = (
        {e["path"]: e["rows"] for e in i.posting_files.files}
        for i in (original, refreshed)
    )
    (replaced_path,) = old.keys() - new.keys()
    assert (
        sum(new[path] for path in new.keys() - old.keys())
        == old[replaced_path]
        < original.ntotal
    )
    reopened = open_index(spark, refreshed.manifest_path)
    assert_rows_equal(reopened.postings(), collect_rows(original.postings()), "doc_id")
    assert before.items() <= snapshot_files(folder).items()


def test_refreshing_reopened_index_requires_original_codebook(
    spark, stored, codebook, folder
):
    deletes = spark.createDataFrame(
        [(0, None)], "doc_id bigint, embedding array<float>"
    )
    with pytest.raises(ArtifactMismatchError, match="full-precision codebook"):
        indexing.refresh_index(open_index(spark, stored.manifest_path), deletes, folder)
    reopened = open_index(spark, stored.manifest_path, codebook)
    refreshed = indexing.refresh_index(reopened, deletes, folder)
    assert_rows_equal(
        refreshed.postings(),
        collect_rows(stored.postings().filter("doc_id != 0")),
        "doc_id",
    )


def test_large_index_files_are_checked_on_executors(spark, stored, folder, monkeypatch):
    monkeypatch.setattr("nearlake.sources.files._DIRECT_LOOKUPS", 0)
    assert open_index(spark, stored.manifest_path).ntotal == stored.ntotal
    with pytest.raises(CheckFailed, match="absent"):
        open_index(
            spark, _copy_index(stored, folder, leave_out=stored.files[-1]["path"])
        )


def test_large_editions_are_trained_in_batches(spark, folder, monkeypatch):
    def raise_with_batch_size(points, stats, nlists, *_):
        raise InterruptedError(sum(nlists), points.count())

    monkeypatch.setattr(editions, "train_codebooks", raise_with_batch_size)
    vectors = make_vector_df(
        spark, make_clustered_vectors(20_000, 1, 2), edition=list("abcde") * 4000
    )
    with pytest.raises(InterruptedError) as exc_info:
        editions.index_per_edition(
            vectors, folder, dimension=2, nlist=lambda rows: rows
        )
    assert exc_info.value.args == (8000, 8000)
