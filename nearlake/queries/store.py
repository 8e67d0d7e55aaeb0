"""Jobs that catalog, audit and copy the published files in ``store_objects``.

To run the same audits on a directory, pass the operators a `build_folder_inventory` result instead.
"""

from pyspark.sql import DataFrame, SparkSession

from nearlake.functions.vectors import DIMENSION
from nearlake.operators import packages, releases
from nearlake.operators.hierarchy import STANDARD_NLIST
from nearlake.plans import publishing
from nearlake.runtime import materialize, scratch_path, repartition_if_small
from nearlake.sources.files import build_inventory
from nearlake.sources.index import index_settings
from nearlake.sources.tables import read_table, write_table

# Index settings that every site is expected to use. The row count comes from each release.
STANDARD_SETTINGS = index_settings(
    DIMENSION, STANDARD_NLIST, [{"name": "doc_id", "type": "long"}]
)


def _read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_inventory(read_table(spark, data_dir, "store_objects"))


def _read_json_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all paths and JSON content in a single scan, without hashing the payloads."""
    return materialize(_read_inventory(spark, data_dir).drop("sha256"))


def describe_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release, relative path, size and SHA-256 of every stored file."""
    return releases.describe_files(_read_inventory(spark, data_dir))


def storage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, total bytes and index bytes of each release."""
    return releases.storage_summary(_read_inventory(spark, data_dir))


def diff_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each release against the site's previous release and report the bytes to upload."""
    return releases.diff_releases(
        materialize(_read_inventory(spark, data_dir).drop("content"))
    )


def check_release_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the documents, model and index of each release are compatible."""
    return releases.check_release_compatibility(
        materialize(_read_inventory(spark, data_dir))
    )


def find_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the index packages in the store and flag the one selected for each site."""
    return packages.find_indexes(_read_json_inventory(spark, data_dir))


def validate_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each package's settings, field by field, against the standard settings."""
    return packages.validate_indexes(
        _read_json_inventory(spark, data_dir), STANDARD_SETTINGS
    )


def reuse_cached_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each site's index is reusable for the standard build, mismatched or absent."""
    return packages.reuse_decisions(
        _read_json_inventory(spark, data_dir), STANDARD_SETTINGS
    )


def verify_package_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each package's files against its manifest: ok, changed, missing or unlisted."""
    return packages.verify_package_files(materialize(_read_inventory(spark, data_dir)))


def audit_manifest_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each index manifest for internal consistency."""
    return packages.audit_manifest_layout(_read_inventory(spark, data_dir))


def publish_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every complete package and list the copied files. Failures are written to a table."""
    objects = repartition_if_small(read_table(spark, data_dir, "store_objects"))
    published = publishing.publish_packages(objects, scratch_path(spark, "packages"))
    write_table(published.failures, scratch_path(spark, "failed-packages"))
    return published.read_back()
