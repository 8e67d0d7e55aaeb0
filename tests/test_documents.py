"""Tests for building, merging and reading document tables."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from nearlake import storage
from nearlake.errors import InvalidOptionError, CheckFailed
from nearlake.operators.checks import check_row_count, check_vectors, reconcile_stages
from nearlake.operators.documents import prepare_candidate_documents
from nearlake.operators.search import lookup_documents
from nearlake.plans.documents import (
    build_documents,
    merge_article_changes,
    preview_documents,
)
from nearlake.plans.manifests import describe_source, describe_table
from nearlake.plans.vectors import register_vectors
from nearlake.sources.corpus import get_dump_provenance, scan_corpus
from nearlake.sources.keyed_files import KeyedFiles
from nearlake.sources.tables import SCHEMAS, write_lookup_table
from tests.brute_force import assert_rows_equal, collect_rows
from tests.helpers import get_query_plan, setting, snapshot_files
from tests.odd_tables import START

LEAD_PARAGRAPH = "x" * 80


@pytest.fixture
def dump(spark):
    rows = [
        (0, "30", " A  b ", None, LEAD_PARAGRAPH),
        (1, "bad", None, "u", LEAD_PARAGRAPH),
        (2, "20", "C", "u", LEAD_PARAGRAPH[1:]),
        (3, "10", "D", "u", LEAD_PARAGRAPH),
        (4, "bad", "E", "u", LEAD_PARAGRAPH),
        (5, "10", "D", "u", LEAD_PARAGRAPH),
    ]
    schema = "source_order bigint, id string, title string, url string, text string"
    return spark.createDataFrame(rows[::-1], schema)


def test_articles_are_filtered_before_assigning_doc_ids(dump, folder):
    result = build_documents(dump, folder)
    assert result.documents.orderBy("doc_id").collect() == [
        (0, 30, "A b", LEAD_PARAGRAPH, "None"),
        (1, 10, "D", LEAD_PARAGRAPH, "u"),
        (2, 10, "D", LEAD_PARAGRAPH, "u"),
    ]
    assert result.quarantine.select("source_order", "id").collect() == [(4, "bad")]


def test_invalid_id_beyond_row_limit_is_ignored(dump, folder):
    result = build_documents(dump, folder, rows=2, strict=True)
    assert (result.rows, result.documents.count(), result.quarantine.count()) == (
        2,
        2,
        0,
    )


@pytest.mark.parametrize(
    "options, error, message",
    [
        ({"rows": 0}, InvalidOptionError, "positive"),
        ({"rows": 4}, CheckFailed, "found 3 documents"),
        ({"rows": 3, "strict": True}, CheckFailed, "no number"),
        ({"strict": True}, CheckFailed, "no number"),
    ],
)
def test_failed_build_writes_nothing(dump, folder, options, error, message):
    with pytest.raises(error, match=message):
        build_documents(dump, folder, **options)
    assert not storage.exists(folder)


def _make_articles_df(spark, count: int, title_predicate: str):
    return (
        spark.range(count)
        .selectExpr(
            "id AS source_order",
            "string(id)",
            f"if({title_predicate}, 'T', '') AS title",
            "'u' AS url",
        )
        .withColumn("text", lit(LEAD_PARAGRAPH))
    )


def test_preview_stops_at_scan_limit(spark, folder):
    assert (
        preview_documents(
            _make_articles_df(spark, 10_005, "id >= 10000"), folder, 1
        ).rows
        == 1
    )
    with pytest.raises(CheckFailed, match="found 0"):
        preview_documents(
            _make_articles_df(spark, 10_005, "id >= 10001"), f"{folder}-2", 1
        )


def test_parquet_layout_is_optimized_for_lookups(spark, folder):
    build_documents(_make_articles_df(spark, 700, "true").repartition(7), folder)
    files = [
        pq.ParquetFile(path)
        for path in storage.list_data_files(f"{folder}/documents.parquet")
    ]
    assert [key for file in files for key in file.read()["doc_id"].to_pylist()] == list(
        range(700)
    )
    for file in files:
        for row_group in map(file.metadata.row_group, range(file.num_row_groups)):
            assert row_group.num_rows <= 128
            assert (
                row_group.column(0).compression == "ZSTD"
                and row_group.column(0).has_column_index
            )


def test_articles_are_cleaned_only_once(table, capsys):
    assert (
        get_query_plan(prepare_candidate_documents(table("articles")), capsys).count(
            "split("
        )
        == 1
    )


def test_merge_is_idempotent_and_preserves_previous_version(table, folder):
    first = merge_article_changes(
        table("live_documents"), table("article_changes"), folder
    )
    files_before = snapshot_files(folder)
    second = merge_article_changes(first.documents, table("article_changes"), folder)
    unchanged_rows = [
        row | {"outcome": "kept"} for row in collect_rows(first.documents)
    ]
    assert_rows_equal(second.documents, unchanged_rows, "doc_id")
    assert files_before.items() <= snapshot_files(folder).items()
    assert first.quarantine.select("title").distinct().collect() == [("Lost",)]


def test_merge_does_not_reuse_deleted_doc_id(spark, folder):
    def make_change_df(operation, page_id):
        return spark.createDataFrame(
            [(1, START, operation, page_id, "T", "u", LEAD_PARAGRAPH)],
            SCHEMAS["article_changes"],
        )

    rows = [(0, 10, "A", LEAD_PARAGRAPH, "u"), (1, 11, "B", LEAD_PARAGRAPH, "u")]
    live_df = spark.createDataFrame(rows, SCHEMAS["live_documents"])
    after_delete_df = merge_article_changes(
        live_df, make_change_df("delete", 11), folder
    ).documents
    after_upsert_df = merge_article_changes(
        after_delete_df, make_change_df("upsert", 12), folder
    ).documents
    assert sorted(after_upsert_df.select("doc_id", "page_id").collect()) == [
        (0, 10),
        (2, 12),
    ]


def test_source_manifest_matches_stored_files(table, encoder, folder):
    path = describe_source(
        table("live_documents"), folder, {"repository": "tests"}, encoder
    )
    manifest = storage.read_json(path)
    assert list(manifest) == sorted(manifest) and manifest["dataset"] == {
        "repository": "tests"
    }
    files = storage.list_data_files(f"{folder}/documents.parquet")
    assert manifest["objects"] == [
        {
            "path": storage.relative(file, folder),
            "min-key": min(keys),
            "max-key": max(keys),
        }
        | storage.digest([Path(file).read_bytes()])
        for file, keys in (
            (file, pq.read_table(file)["doc_id"].to_pylist()) for file in files
        )
    ]
    encoder.require_match(manifest["embedding"])


def _write_shard(
    folder: str, name: str, ids: range, columns=("id", "title", "url", "text")
):
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    id_strings = pa.array(map(str, ids), pa.string())
    pq.write_table(pa.table(dict.fromkeys(columns, id_strings)), path, row_group_size=7)


def test_ordinals_follow_file_name_order_regardless_of_partitioning(spark, folder):
    shards = {
        "Z.parquet": range(3),
        "a b+%/é.parquet": range(3, 60),
        "b.parquet": range(60, 60),
    }
    shards["c/d/e.parquet"] = range(60, 70)
    for name, ids in shards.items():
        _write_shard(folder, name, ids)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        rows = (
            scan_corpus(spark, folder)
            .select("ordinal", "shard", "row_in_shard", "id")
            .collect()
        )
    assert sorted(rows) == [
        (key, name, row_index, str(key))
        for name, ids in shards.items()
        for row_index, key in enumerate(ids)
    ]


def test_missing_column_error_identifies_dump_file(spark, folder):
    _write_shard(folder, "good.parquet", range(3))
    provenance = get_dump_provenance(folder)
    _write_shard(folder, "short.parquet", range(3), ("id", "title", "text"))
    assert get_dump_provenance(folder) != provenance
    with pytest.raises(CheckFailed, match=r"short\.parquet.*url"):
        scan_corpus(spark, folder)


def test_data_quality_checks_report_or_raise(table):
    documents_df = table("live_documents")
    vectors_df = table("doc_vectors")
    assert check_row_count(documents_df, 91).collect() == [(90, 91, False)]
    with pytest.raises(CheckFailed, match="302 rows instead of 90"):
        reconcile_stages(documents_df, vectors_df, expected_rows=90)
    with pytest.raises(CheckFailed, match="malformed"):
        check_vectors(vectors_df, strict=True)
    zero_vectors_df = vectors_df.filter(
        "array_max(embedding) = 0 AND array_min(embedding) = 0"
    )
    assert check_vectors(zero_vectors_df, strict=True).select(
        "verdict", "vectors"
    ).collect() == [("zero", 2)]


def test_register_vectors_quarantines_malformed_rows_with_reason(spark, table, folder):
    register_vectors(table("doc_vectors"), "exported", folder)
    reason_counts = dict(
        spark.table("exported_quarantine").groupBy("reason").count().collect()
    )
    assert reason_counts == {
        "missing": 1,
        "wrong_dimension": 3,
        "null_value": 3,
        "not_finite": 3,
    }
    assert spark.table("exported").count() == 302 - 10


def test_copied_dump_has_same_revision(spark, folder):
    _write_shard(f"{folder}/dump", "a.parquet", range(3))
    copy_dir = shutil.copytree(
        f"{folder}/dump", f"{folder}/elsewhere", copy_function=shutil.copyfile
    )
    assert get_dump_provenance(copy_dir, "name") == get_dump_provenance(
        f"{folder}/dump/", "name"
    )
    assert get_dump_provenance(copy_dir, "name", "given") == {
        "repository": "name",
        "revision": "given",
    }


def test_bulk_lookup_prunes_files_without_matching_keys(spark, folder, capsys):
    documents_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id AS doc_id", "hex(id) AS text"
    )
    lookup_table = write_lookup_table(
        documents_df, f"{folder}/documents.parquet", already_sorted=True
    )
    entries = describe_table(lookup_table, folder, 40_000)["objects"]
    for entry in entries[2:7]:
        Path(folder, entry["path"]).write_bytes(
            b"deliberately overwritten by this test"
        )

    hits_df = spark.range(3000, 7000).union(spark.range(39_000, 40_001)).toDF("doc_id")
    pruned_df = KeyedFiles(
        spark, folder, entries, "doc_id bigint, text string"
    ).holding(hits_df)
    matched_df = lookup_documents(hits_df, pruned_df)
    assert len(pruned_df.inputFiles()) == 3 and len(matched_df.collect()) == 5000
    assert "GreaterThanOrEqual(doc_id,39000)" in get_query_plan(matched_df, capsys)
