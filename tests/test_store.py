"""Test auditing and copying published files, using real directories and hand-computed results."""

import json
from pathlib import Path

import pytest

from nearlake import storage
from nearlake.errors import CheckFailed, OutputExistsError
from nearlake.operators import packages, releases
from nearlake.plans.publishing import (
    copy_listed_files,
    publish_folder,
    publish_packages,
)
from nearlake.queries.store import STANDARD_SETTINGS
from nearlake.queries.store_sql import FILE_DIGESTS, PACKAGE_CATALOG, PUBLISHED_FILES
from nearlake.sources.files import build_folder_inventory, build_inventory
from nearlake.sources.tables import SCHEMAS
from tests.brute_force import assert_rows_equal
from tests.odd_tables import START, make_valid_release


def _as_bytes(content) -> bytes:
    return content if isinstance(content, bytes) else json.dumps(content).encode()


def _make_store_df(spark, **sites):
    rows = [
        (f"{site}/r/{name}", START, _as_bytes(content))
        for site, files in sites.items()
        for name, content in files.items()
        if content is not None
    ]
    return spark.createDataFrame(rows, SCHEMAS["store_objects"])


def test_folder_source_matches_table_source(spark, odd, folder):
    for row in odd.rows("store_objects"):
        storage.write_bytes(f"{folder}/{row['file_path']}", row["payload"])
    files_df = build_folder_inventory(spark, folder)
    key = "site release_name relative_path"
    assert_rows_equal(releases.describe_files(files_df), odd.sql(FILE_DIGESTS), key)
    assert_rows_equal(
        packages.find_indexes(files_df), odd.sql(PACKAGE_CATALOG), "manifest_path"
    )
    published_df = publish_folder(spark, folder, f"{folder}-copies").read_back()
    assert_rows_equal(
        published_df, odd.sql(PUBLISHED_FILES), "manifest_path relative_path"
    )


def test_verification_distinguishes_missing_changed_and_unlisted_files(spark):
    faults = {
        "index/roots.parquet": None,
        "index/centroids.parquet": b"x",
        "index/.hidden": b"",
    }
    files_df = build_inventory(
        _make_store_df(spark, site=make_valid_release() | faults)
    )
    report_df = (
        packages.verify_package_files(files_df)
        .filter("status != 'ok'")
        .drop("manifest_path")
    )
    assert sorted(report_df.collect()) == [
        (".hidden", "unlisted", 0),
        ("centroids.parquet", "changed", 1),
        ("roots.parquet", "missing", None),
    ]
    with pytest.raises(CheckFailed, match="damaged"):
        packages.verify_package_files(files_df, strict=True)


def test_only_first_package_per_site_is_reusable(spark):
    outdated = make_valid_release() | {
        "index.old/manifest.json": make_valid_release()["index/manifest.json"]
    }
    outdated["index/manifest.json"]["index"] |= {"nlist": "4096", "replicas": 2}
    files_df = build_inventory(
        _make_store_df(spark, a=make_valid_release(), b=outdated, c={"model.json": b""})
    )
    assert sorted(packages.reuse_decisions(files_df, STANDARD_SETTINGS).collect()) == [
        ("a", "a/r/index/manifest.json", "reuse", []),
        ("b", "b/r/index/manifest.json", "mismatch", ["nlist", "no-other-fields"]),
        ("c", None, "build", []),
    ]
    with pytest.raises(CheckFailed, match="nlist"):
        packages.validate_indexes(files_df, STANDARD_SETTINGS, strict=True)


def test_publish_reports_and_skips_packages_with_missing_files_or_path_traversal(
    spark, folder
):
    traversal_release = make_valid_release() | {"index/../../../escaped": b"x"}
    traversal_release["index/manifest.json"]["hierarchy"]["roots"][
        "path"
    ] = "../../../escaped"
    objects_df = _make_store_df(
        spark,
        a=make_valid_release(),
        b=make_valid_release() | {"index/roots.parquet": None},
        c=traversal_release,
    )
    published = publish_packages(objects_df, f"{folder}/deep/down")
    assert sorted(published.failures.collect()) == [
        ("b/r/index/manifest.json", "roots.parquet"),
        ("c/r/index/manifest.json", "../../../escaped"),
    ]
    target_paths = dict(published.copies.select("relative_path", "target").collect())
    assert sorted(target_paths.values()) == [
        f"{folder}/{name}" for name in storage.files(folder)
    ]
    assert (
        len(target_paths) == 6
        and Path(target_paths["roots.parquet"]).read_bytes() == b"roots"
    )
    with pytest.raises(OutputExistsError):
        publish_packages(objects_df, f"{folder}/deep/down")


def test_copy_fails_on_manifest_checksum_mismatch(spark, folder):
    storage.write_bytes(f"{folder}/from/part", b"altered")
    entry = {"path": "part", **storage.digest([b"written"])}
    with pytest.raises(CheckFailed, match="differ"):
        copy_listed_files(spark, [(f"{folder}/from", f"{folder}/to", [entry])])
