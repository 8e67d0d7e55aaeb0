"""End-to-end tests for dataset build options, stages and published releases."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from nearlake import storage
from nearlake.errors import (
    InvalidOptionError,
    CheckFailed,
    ArtifactMismatchError,
    OutputExistsError,
)
from nearlake.operators import packages, releases
from nearlake.plans import dataset as building
from nearlake.plans.dataset import DatasetBuild, build_dataset, open_dataset
from nearlake.plans.searching import semantic_search
from nearlake.plans.vectors import write_embeddings
from nearlake.runtime import materialize
from nearlake.sources.files import build_folder_inventory
from nearlake.sources.index import index_settings
from tests.helpers import snapshot_files

ORIGIN = {"repository": "odd tables", "revision": "1"}


@pytest.fixture(scope="module")
def build(table, encoder, tmp_path_factory):
    work_dir = str(tmp_path_factory.mktemp("work"))
    return DatasetBuild(
        table("articles"), encoder, work_dir, ORIGIN, rows=60, nlist=4, run="first"
    )


@pytest.fixture(scope="module")
def site(build, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("store") / "site")
    build.publish(output_dir)
    return output_dir


def _get_run_ids(build) -> list[str]:
    return [
        stage.manifest["run"]
        for stage in (build.documents, build.embeddings, build.index)
    ]


@pytest.mark.parametrize(
    "options", [{"rows": 0}, {"batch_size": 0}, {"nlist": 0}, {"rows": 5, "nlist": 6}]
)
def test_build_fails_fast_on_invalid_options(build, folder, options):
    with pytest.raises(InvalidOptionError):
        build_dataset(
            build.articles, build.encoder, folder, folder, origin=ORIGIN, **options
        )
    assert not storage.exists(folder)


def test_build_fails_fast_on_existing_output(build, site, folder, tmp_path):
    storage.write_bytes(f"{tmp_path}/foreign/notes.txt", b"not ours")
    files_before = snapshot_files(site)
    for output_dir in (site, f"{tmp_path}/foreign"):
        with pytest.raises(OutputExistsError):
            build_dataset(
                build.articles, build.encoder, folder, output_dir, origin=ORIGIN
            )
    assert snapshot_files(site) == files_before and not storage.exists(folder)


def test_release_passes_all_storage_audits(spark, site):
    inventory_df = materialize(build_folder_inventory(spark, storage.parent(site)))
    (release,) = releases.check_release_compatibility(inventory_df).collect()
    assert release.compatible
    verified_df = packages.verify_package_files(inventory_df, strict=True)
    assert {row.status for row in verified_df.collect()} == {"ok"}
    assert all(packages.audit_manifest_layout(inventory_df).first())
    expected_settings = index_settings(384, 4, [{"name": "doc_id", "type": "long"}])
    assert (
        packages.validate_indexes(inventory_df, expected_settings, strict=True).count()
        == 7
    )

    summary = open_dataset(spark, site).summary()
    totals = releases.storage_summary(inventory_df).first()
    assert (summary["files"], summary["bytes"]) == (totals.files, totals.bytes)
    assert not any("embeddings" in name for name in storage.files(site))


def test_search_uses_release_model(spark, site, encoder):
    dataset = open_dataset(spark, site)
    target_doc = dataset.documents.filter("doc_id = 59").first()
    rows = [(1, f"{target_doc.title} {target_doc.text}".upper()), (2, " ")]
    requests_df = spark.createDataFrame(rows, "request_id bigint, query_text string")
    (hit,) = dataset.search(requests_df, k=1).collect()
    assert (hit.request_id, hit.doc_id, hit.url) == (
        1,
        59,
        target_doc.url,
    ) and hit.distance < 1e-3
    with pytest.raises(ArtifactMismatchError):
        semantic_search(
            dataset.index,
            dataset.documents,
            replace(encoder, max_length=8),
            requests_df,
        )


def test_stages_are_reused_only_when_options_match(build, site):
    assert _get_run_ids(replace(build, batch_size=3, run="same")) == [
        "first",
        "first",
        "first",
    ]
    assert _get_run_ids(replace(build, nlist=3, run="nlist")) == [
        "first",
        "first",
        "nlist",
    ]
    other_model_build = replace(
        build, encoder=replace(build.encoder, max_length=8), run="model"
    )
    assert other_model_build.documents.manifest["run"] == "first"
    assert other_model_build.embeddings.manifest["run"] == "model"
    for overrides in ({"rows": 61}, {"origin": ORIGIN | {"revision": "2"}}):
        assert (
            replace(build, **overrides, run="input").documents.manifest["run"]
            == "input"
        )


def test_publish_is_atomic_and_retryable(spark, build, folder, monkeypatch):
    def simulate_failed_publish(force: bool):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(building, "record_model", lambda *_: 1 / 0)
            build.publish(folder, force)

    simulate_failed_publish(force=False)
    with pytest.raises(CheckFailed, match="no dataset"):
        open_dataset(spark, folder)
    first = build.publish(folder)

    simulate_failed_publish(force=True)
    assert open_dataset(spark, folder).release.folder == first.release.folder
    second = build.publish(folder, force=True)
    assert open_dataset(spark, folder).release.folder == second.release.folder
    assert second.release.folder != first.release.folder
    assert first.documents.count() == second.index.postings().count() == 60


def test_interrupted_build_resumes_from_incomplete_stage(build, folder, monkeypatch):
    def write_half_then_fail(documents_df, *args):
        write_embeddings(documents_df.filter("doc_id < 30"), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(building, "write_embeddings", write_half_then_fail)
        replace(build, work=folder).publish(f"{folder}/output")
    assert not storage.exists(f"{folder}/output")

    resumed_build = replace(build, work=folder, run="second")
    postings_df = resumed_build.publish(f"{folder}/output").index.postings()
    assert sorted(row.doc_id for row in postings_df.collect()) == list(range(60))
    assert _get_run_ids(resumed_build) == ["first", "second", "second"]


def test_stage_with_missing_rows_is_not_reused(build, folder):
    fresh_build = replace(build, work=folder)
    data_file = next(
        iter(storage.list_data_files(fresh_build.embeddings.path(building.EMBEDDINGS)))
    )
    Path(data_file).unlink()
    with pytest.raises(CheckFailed, match="instead of 60"):
        replace(fresh_build, run="again").publish(f"{folder}/output")
    assert not storage.exists(f"{folder}/output")


def test_failed_publish_cleans_up_its_files_and_logs_orphaned_release(
    build, folder, monkeypatch, caplog
):
    storage.write_bytes(
        f"{folder}/v000001/documents.parquet/part", b"left by a killed run"
    )
    files_before = snapshot_files(folder)
    monkeypatch.setattr(building, "record_model", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        build.publish(folder)
    assert snapshot_files(folder) == files_before and list(storage.entries(folder)) == [
        "v000001"
    ]
    assert f"{folder}/v000001 is left" in caplog.text


def test_build_scans_dump_until_requested_row_count_is_reached(spark, encoder, folder):
    articles_df = spark.range(30_000).selectExpr(
        "id AS source_order",
        "string(id)",
        "if(id % 3 = 0, 'bal', '') AS title",
        "'u' AS url",
        "repeat('tusk ', 20 + int(id % 7)) AS text",
    )
    paths = f"{folder}/work", f"{folder}/output"
    dataset = build_dataset(
        articles_df, encoder, *paths, origin=ORIGIN, rows=10_000, nlist=4
    )
    assert dataset.documents.count() == dataset.index.ntotal == 10_000


@pytest.mark.parametrize(
    "file, member, change, complaint",
    [
        ("model.json", "parity-probe", {"text": "bal tusk"}, "parity probe"),
        ("source-manifest.json", "embedding", {"onnx-sha256": "0"}, "onnx-sha256"),
        ("index/manifest.json", "embedding", {"max-length": 9}, "max-length"),
        ("index/manifest.json", "index", {"ntotal": 59}, "not the index"),
    ],
)
def test_search_rejects_release_with_mismatched_artifacts(
    spark, site, folder, file, member, change, complaint
):
    path = Path(shutil.copytree(site, folder), "v000001", file)
    manifest = json.loads(path.read_text())
    path.write_text(json.dumps(manifest | {member: manifest[member] | change}))
    requests_df = spark.createDataFrame(
        [(1, "bal")], "request_id bigint, query_text string"
    )
    with pytest.raises(ArtifactMismatchError, match=complaint):
        open_dataset(spark, folder).search(requests_df)


def test_rebuild_requires_recorded_revisions(spark, build, site, folder):
    original = open_dataset(spark, site)
    paths = (f"{folder}/work", f"{folder}/output")
    negated_model = replace(build.encoder.model, weights=-build.encoder.model.weights)
    mismatches = [(build.encoder, ORIGIN | {"revision": "2"})]
    for encoder, origin in [
        *mismatches,
        (replace(build.encoder, model=negated_model), ORIGIN),
    ]:
        with pytest.raises(ArtifactMismatchError, match="other revisions"):
            building.rebuild_dataset(
                original, build.articles, encoder, *paths, origin=origin
            )
    assert not storage.exists(folder)

    articles_df = build.articles.repartition(3)
    rebuilt = building.rebuild_dataset(
        original, articles_df, build.encoder, *paths, origin=ORIGIN
    )
    assert sorted(rebuilt.index.postings().collect()) == sorted(
        original.index.postings().collect()
    )


def test_copying_stage_files_detects_checksum_mismatch(spark, build, folder):
    entries = [entry | {"sha256": "0"} for entry in build.documents.manifest["objects"]]
    with pytest.raises(CheckFailed, match="differ"):
        building.copy_listed_files(spark, [(build.documents.folder, folder, entries)])
