"""Discover and audit the index packages in a file inventory; see `sources.files`.

Manifests are untrusted: one that is truncated, unrecognized or wrongly typed is skipped or fails
its check, but never fails the job. Most audits scan the inventory more than once, so materialize it
first if it hashes large payloads.
"""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    forall,
    get,
    inline,
    left,
    length,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    try_add,
    when,
)

from nearlake.functions.expressions import pushdown_barrier, null_as_false
from nearlake.functions.json_values import (
    json_integer,
    json_keys,
    json_list,
    json_member,
    json_number,
    json_string,
    json_text,
    parse_json_file,
    json_equals,
)
from nearlake.layout import (
    FORMAT_VERSION,
    MANIFEST_NAME,
    POSTINGS_MANIFEST,
    SOURCE_MANIFEST,
)
from nearlake.operators.checks import require_empty
from nearlake.operators.joins import lookup_join


def is_package(manifest: Column | str) -> Column:
    has_id = json_member(manifest, "package-uuid").isNotNull()
    return null_as_false(
        (json_number(manifest, "format-version") == FORMAT_VERSION) & has_id
    )


def parse_packages(files: DataFrame) -> DataFrame:
    """Return each package's ``manifest_path``, ``site``, ``modified_at`` and parsed ``manifest``."""
    path = col("file_path")
    manifest_files = files.filter(
        path.endswith(f"/{MANIFEST_NAME}") | (path == MANIFEST_NAME)
    )
    return manifest_files.select(
        path.alias("manifest_path"),
        substring_index(path, "/", 1).alias("site"),
        "modified_at",
        pushdown_barrier(manifest=parse_json_file("content")),
    ).filter(is_package("manifest"))


def resolve_package_path(relative_path: Column | str) -> Column:
    """Resolve `relative_path` against the folder of ``manifest_path`` to get its ``file_path``."""
    folder = left("manifest_path", length("manifest_path") - len(MANIFEST_NAME))
    return concat(folder, relative_path)


def manifest_entries() -> Column:
    """Extract ``path``, ``size`` and ``sha256`` for a manifest's root, centroid and posting files."""
    codebook = array(
        *(json_member("manifest", "hierarchy", p) for p in ("roots", "centroids"))
    )
    return transform(
        coalesce(
            concat(codebook, json_list("manifest", "postings", "files")), codebook
        ),
        lambda entry: struct(
            json_string(entry, "path").alias("path"),
            json_integer(entry, "size").alias("size"),
            json_string(entry, "sha256").alias("sha256"),
        ),
    )


def with_listed_files(packages: DataFrame) -> DataFrame:
    """Replace ``manifest`` from `parse_packages` with ``listed``, its entries deduplicated by path.

    Conflicting entries get a null hash, since no file can match them all. Deduplication happens
    within each row, so it also works on streaming DataFrames.
    """

    def get_adjacent(array_col: str, index: Column, offset: int) -> Column:
        return get(array_col, index + offset)

    sorted_entries = sort_array(
        F.filter(manifest_entries(), lambda entry: entry["path"].isNotNull())
    )
    distinct_entries = F.filter(
        "_all", lambda entry, i: ~entry.eqNullSafe(get_adjacent("_all", i, -1))
    )
    unique_by_path = transform(
        "_distinct",
        lambda entry, i: when(
            entry["path"] == get_adjacent("_distinct", i, -1)["path"], None
        )
        .when(
            entry["path"] == get_adjacent("_distinct", i, 1)["path"],
            entry.withField("sha256", lit(None).cast("string")),
        )
        .otherwise(entry),
    )
    return (
        packages.withColumn("_all", sorted_entries)
        .withColumn("_distinct", distinct_entries)
        .select(
            *packages.drop("manifest").columns,
            pushdown_barrier(listed=array_compact(unique_by_path)),
        )
    )


def _path_order() -> Column:
    """Return a sort key that compares paths by segment, so ``index/`` precedes ``index.old/``."""
    return split("manifest_path", "/")


def find_indexes(files: DataFrame) -> DataFrame:
    """Build a package catalog, flagging each site's first package by path as ``chosen``."""
    packages = parse_packages(files)
    first_path = min_by("manifest_path", _path_order())
    first_per_site = packages.groupBy("site").agg(first_path.alias("manifest_path"))
    catalog = packages.select(
        "manifest_path",
        "site",
        json_string("manifest", "package-uuid").alias("package_uuid"),
        json_string("manifest", "index", "metric").alias("metric"),
        json_integer("manifest", "index", "nlist").alias("nlist"),
        json_integer("manifest", "index", "ntotal").alias("ntotal"),
    )
    chosen_flags = first_per_site.select("manifest_path", lit(True).alias("chosen"))
    return catalog.join(chosen_flags, "manifest_path", "left").fillna(False, ["chosen"])


def _with_checks(files: DataFrame, expected: Mapping[str, Any]) -> DataFrame:
    """Return each package with its ``checks``: structs of ``check_name``, ``passed`` and ``found``."""

    def build_check(name: str, passed: Column, actual: Column) -> Column:
        return struct(
            lit(name).alias("check_name"),
            null_as_false(passed).alias("passed"),
            actual.alias("found"),
        )

    def get_source_manifest_path(path_col: str) -> Column:
        return concat(substring_index(path_col, "/", 2), lit(f"/{SOURCE_MANIFEST}"))

    checks = []
    for name, value in expected.items():
        actual_json = json_text("manifest", "index", name)
        expected_json = json.dumps(
            value, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        checks.append(
            build_check(name, json_equals(actual_json, lit(expected_json)), actual_json)
        )
    if "ntotal" not in expected:
        count_matches = json_number("manifest", "index", "ntotal") == col(
            "_source_rows"
        )
        checks.append(
            build_check(
                "ntotal", count_matches, json_text("manifest", "index", "ntotal")
            )
        )
    extra_fields = array_except(
        json_keys("manifest", "index"), lit([*expected, "ntotal"])
    )
    checks.append(
        build_check(
            "no-other-fields", array_size(extra_fields) == 0, to_json(extra_fields)
        )
    )

    sources = files.filter(
        col("file_path") == get_source_manifest_path("file_path")
    ).select(
        col("file_path").alias("_source"),
        json_number(parse_json_file("content"), "rows").alias("_source_rows"),
    )
    return (
        parse_packages(files)
        .withColumn("_source", get_source_manifest_path("manifest_path"))
        .join(sources, "_source", "left")
        .select("site", "manifest_path", pushdown_barrier(checks=array(*checks)))
    )


def validate_indexes(
    files: DataFrame, expected: Mapping[str, Any], *, strict: bool = False
) -> DataFrame:
    """Validate each package's ``index`` settings against `expected`, returning one row per check.

    Unless set in `expected`, ``ntotal`` must equal ``rows`` in the release's source manifest. A
    final check, ``no-other-fields``, fails on unexpected settings.
    """
    report = _with_checks(files, expected).select("manifest_path", inline("checks"))
    if strict:
        require_empty(
            report.filter(~col("passed")), "index settings differ from the request"
        )
    return report


def reuse_decisions(files: DataFrame, expected: Mapping[str, Any]) -> DataFrame:
    """Decide per site whether to ``reuse`` its first package, report a ``mismatch``, or ``build``."""
    failed = sort_array(
        F.filter("checks", lambda check: ~check["passed"])["check_name"]
    )
    first_package = min_by(
        struct("manifest_path", failed.alias("failed")), _path_order()
    )
    first_per_site = (
        _with_checks(files, expected).groupBy("site").agg(first_package.alias("first"))
    )
    sites = files.select(substring_index("file_path", "/", 1).alias("site")).distinct()
    decision = (
        when(col("first").isNull(), "build")
        .when(size("first.failed") == 0, "reuse")
        .otherwise("mismatch")
    )
    return sites.join(first_per_site, "site", "left").select(
        "site",
        "first.manifest_path",
        decision.alias("decision"),
        coalesce("first.failed", array()).alias("failed_checks"),
    )


def verify_package_files(files: DataFrame, *, strict: bool = False) -> DataFrame:
    """Report the ``status`` of each file in a package's manifest or folder.

    The status is ``ok``, ``changed``, ``missing`` or ``unlisted``. With `strict`, changed or
    missing files raise an error.
    """
    packages = parse_packages(files)
    listed_files = with_listed_files(packages).select(
        "manifest_path", explode("listed").alias("listed")
    )
    listed_files = listed_files.withColumn("relative_path", col("listed.path"))

    # A file may belong to a package in any ancestor folder, so equi-join on each ancestor.
    path = col("file_path")
    path_suffixes = transform(
        sequence(lit(1), size(split(path, "/"))),
        lambda depth: call_function("substring_index", path, lit("/"), -depth),
    )
    folder = left(path, length(path) - length("relative_path"))
    candidates = files.withColumn("relative_path", explode(path_suffixes)).select(
        concat(folder, lit(MANIFEST_NAME)).alias("manifest_path"),
        "relative_path",
        "size",
        "sha256",
    )
    stored_files = lookup_join(
        candidates, packages.select("manifest_path"), ["manifest_path"]
    )

    status = (
        when(col("size").isNull(), "missing")
        .when(col("listed").isNull(), "unlisted")
        .when(is_intact(), "ok")
        .otherwise("changed")
    )
    report = (
        listed_files.join(stored_files, ["manifest_path", "relative_path"], "full")
        .filter(~col("relative_path").isin(MANIFEST_NAME, POSTINGS_MANIFEST))
        .withColumns({"status": status, "stored_size": col("size")})
        .select("manifest_path", "relative_path", "status", "stored_size")
    )
    if strict:
        require_empty(
            report.filter(col("status").isin("missing", "changed")), "damaged packages"
        )
    return report


def is_intact() -> Column:
    """Check whether a stored file's size and checksum match its ``listed`` entry."""
    return (col("size") == col("listed.size")) & (col("sha256") == col("listed.sha256"))


def audit_manifest_layout(files: DataFrame) -> DataFrame:
    """Check each manifest's offsets, cluster ranges, row total and paths for internal consistency."""
    integer_fields = ("cid-bucket", "min-cid", "max-cid", "rows", "size")
    entries = transform(
        json_list("manifest", "postings", "files"),
        lambda entry: struct(
            json_string(entry, "path").alias("path"),
            *(json_integer(entry, name).alias(name) for name in integer_fields),
        ),
    )
    offsets = transform(
        json_list("manifest", "hierarchy", "cid-offsets"), lambda o: json_integer(o)
    )
    layout = parse_packages(files).withColumns({"entries": entries, "offsets": offsets})

    def sum_field(name: str) -> Column:
        values = coalesce(array_compact(col("entries")[name]), array())
        return aggregate(values, lit(0).cast("bigint"), try_add)

    def is_within_bucket(entry: Column) -> Column:
        bucket = entry["cid-bucket"].try_cast("int")
        start = get("offsets", bucket)
        end = get("offsets", try_add(bucket, lit(1)))
        min_cid = entry["min-cid"]
        max_cid = entry["max-cid"]
        return (start <= min_cid) & (min_cid <= max_cid) & (max_cid < end)

    offset_checks = transform(
        "offsets",
        lambda offset, i: when(i == 0, offset == 0).otherwise(
            offset > get("offsets", i - 1)
        ),
    )
    offsets_ok = (
        (
            array_size("offsets") - 1
            == json_integer("manifest", "hierarchy", "root-count")
        )
        & forall(offset_checks, lambda passed: passed)
        & (array_max("offsets") == json_integer("manifest", "index", "nlist"))
    )
    num_distinct_paths = array_size(array_distinct(array_compact("entries.path")))
    return layout.select(
        "manifest_path",
        coalesce(array_size("entries"), lit(0)).cast("bigint").alias("posting_files"),
        sum_field("rows").alias("listed_rows"),
        sum_field("size").alias("listed_bytes"),
        null_as_false(offsets_ok).alias("offsets_ok"),
        null_as_false(forall("entries", is_within_bucket)).alias("ranges_ok"),
        null_as_false(
            sum_field("rows") == json_integer("manifest", "index", "ntotal")
        ).alias("total_ok"),
        null_as_false(num_distinct_paths == array_size("entries")).alias("paths_ok"),
    )
