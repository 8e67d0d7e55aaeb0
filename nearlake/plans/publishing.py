"""Publish index packages by copying the files in each manifest, skipping incomplete packages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_union,
    col,
    concat,
    concat_ws,
    expr,
    left,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    when,
)

from nearlake import storage
from nearlake.errors import CheckFailed, OutputExistsError
from nearlake.functions.expressions import pushdown_barrier
from nearlake.functions.json_values import json_list
from nearlake.layout import MANIFEST_NAME, POSTINGS_MANIFEST
from nearlake.operators.packages import (
    resolve_package_path,
    manifest_entries,
    parse_packages,
)
from nearlake.runtime import materialize
from nearlake.sources.files import (
    join_path,
    copy_files,
    file_digest,
    build_folder_inventory,
    build_inventory,
    write_files,
)

# An empty, "." or ".." segment could allow path traversal outside the package folder.
_UNSAFE_PATH = r"(\A|/)\.{0,2}(/|\z)"


@dataclass(frozen=True)
class PublishedPackages:
    """Publish result: `copies` lists each ``target``, and `failures` lists each ``absent_path``.

    ``absent_path`` is null when a manifest omits a required file entry.
    """

    copies: DataFrame
    failures: DataFrame

    def read_back(self) -> DataFrame:
        """Read each copied file from the destination and return its size and SHA-256."""
        num_partitions = self.copies.sparkSession.sparkContext.defaultParallelism
        digests = self.copies.repartition(num_partitions, "target").withColumn(
            "file", file_digest("target")
        )
        return digests.select("manifest_path", "relative_path", "file.*")


def publish_packages(objects: DataFrame, destination: str) -> PublishedPackages:
    """Copy each complete package in a table of files to its own folder in a new `destination`.

    Files are selected by path only. Manifests are copied last, so readers never see a partially
    copied package.
    """
    inventory = materialize(build_inventory(objects).drop("sha256"))
    return _publish(inventory, objects.select("file_path", "payload"), destination)


def publish_folder(
    spark: SparkSession, folder: str, destination: str
) -> PublishedPackages:
    """Publish the packages under `folder` like `publish_packages`, streaming files from storage."""
    inventory = materialize(build_folder_inventory(spark, folder).drop("sha256"))
    sources = inventory.select(
        "file_path", join_path(folder, "file_path").alias("source")
    )
    return _publish(inventory, sources, destination)


def _publish(
    inventory: DataFrame, contents: DataFrame, destination: str
) -> PublishedPackages:
    """Copy complete packages, taking each file's ``payload`` or ``source`` from `contents`."""
    if storage.entries(destination):
        raise OutputExistsError(f"{destination} is not empty")
    package_files = materialize(_list_package_files(inventory))
    failures = package_files.filter(~col("stored") & col("required")).select(
        "manifest_path", col("relative_path").alias("absent_path")
    )
    copies = package_files.filter("stored").join(failures, "manifest_path", "left_anti")
    target = join_path(destination, concat_ws("/", _folder_name(), "relative_path"))
    copies = copies.withColumn("target", target)

    is_manifest = col("relative_path") == MANIFEST_NAME
    data_files = copies.filter(~is_manifest).select("file_path", "target")
    write_files(data_files.join(contents, "file_path").drop("file_path"))
    manifests = copies.filter(is_manifest)
    write_files(
        manifests.join(inventory, "file_path").select(
            "target", expr("content AS payload")
        )
    )
    return PublishedPackages(
        copies.select("manifest_path", "relative_path", "target"), failures
    )


def _list_package_files(inventory: DataFrame) -> DataFrame:
    """List each package's file paths with ``required`` and ``stored`` flags."""
    # A missing manifest field produces a null path, which never matches a stored file.
    has_postings = json_list("manifest", "postings", "files").isNotNull()
    manifest_name = when(has_postings, lit(MANIFEST_NAME))
    required_paths = array_distinct(
        array_append(manifest_entries()["path"], manifest_name)
    )
    packages = parse_packages(inventory).select(
        "manifest_path", pushdown_barrier(paths=required_paths)
    )
    all_paths = array_union("paths", lit([POSTINGS_MANIFEST]))
    expected_files = packages.select(
        "manifest_path",
        size("paths").alias("required_paths"),
        posexplode(all_paths).alias("at", "relative_path"),
    ).withColumn("file_path", resolve_package_path("relative_path"))
    existing_files = inventory.select("file_path", lit(True).alias("present"))
    is_stored = col("present").isNotNull() & ~col("relative_path").rlike(_UNSAFE_PATH)
    return expected_files.join(existing_files, "file_path", "left").select(
        "manifest_path",
        "relative_path",
        "file_path",
        (col("at") < col("required_paths")).alias("required"),
        is_stored.alias("stored"),
    )


def _folder_name() -> Column:
    """Build a readable package folder name, suffixed with a hash of its path for uniqueness."""
    slug = left(
        regexp_replace(resolve_package_path(lit("")), "[^A-Za-z0-9]+", "-"), lit(80)
    )
    return concat(slug, left(sha2("manifest_path", 256), lit(16)))


def copy_listed_files(
    spark: SparkSession,
    copy_specs: Sequence[tuple[str, str, Sequence[Mapping[str, Any]]]],
) -> None:
    """Copy files and verify checksums for each (source folder, target folder, manifest entries)."""
    rows = [
        {
            "source": storage.join(source, entry["path"]),
            "target": storage.join(target, entry["path"]),
            "sha256": entry["sha256"],
        }
        for source, target, entries in copy_specs
        for entry in entries
    ]
    if rows:
        copies = copy_files(spark.createDataFrame(pa.Table.from_pylist(rows)))
        mismatches = copies.filter(col("copied") != col("sha256"))
        if example := mismatches.agg(F.min("source")).first()[0]:
            raise CheckFailed(
                f"files differ from what their manifest records, such as {example}"
            )
