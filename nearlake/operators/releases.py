"""Reports on a file inventory of published datasets, laid out as ``SITE/RELEASE/...``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    split,
    struct,
    transform,
    when,
)

from nearlake.functions.expressions import pushdown_barrier, null_as_false
from nearlake.functions.json_values import (
    json_integer,
    json_list,
    json_member,
    json_number,
    json_string,
    json_text,
    parse_json_file,
    json_equals,
)
from nearlake.layout import (
    INDEX_FOLDER,
    INDEX_MANIFEST,
    MODEL_FOLDER,
    MODEL_MANIFEST,
    SOURCE_MANIFEST,
)
from nearlake.operators.joins import lookup_join
from nearlake.operators.ordering import number_rows
from nearlake.operators.packages import is_package

RELEASE_KEY = ("site", "release_name")


def _with_path_components(files: DataFrame) -> DataFrame:
    parts = split("file_path", "/", 3)
    names = (*RELEASE_KEY, "relative_path")
    return files.withColumns({name: get(parts, i) for i, name in enumerate(names)})


def describe_files(files: DataFrame) -> DataFrame:
    """Return the release, relative path, size and SHA-256 of every file."""
    return _with_path_components(files).select(
        *RELEASE_KEY, "relative_path", "size", "sha256"
    )


def _value_for_path(relative_path: str, value_col: str) -> Column:
    """Return an aggregate that selects `value_col` from a release's file at `relative_path`."""
    return F.max(when(col("relative_path") == relative_path, col(value_col)))


def storage_summary(files: DataFrame) -> DataFrame:
    """Summarize the file count, total bytes and index bytes of each release."""
    is_index_file = col("relative_path").startswith(f"{INDEX_FOLDER}/")
    return (
        _with_path_components(files)
        .groupBy(*RELEASE_KEY)
        .agg(
            count("*").alias("files"),
            F.sum("size").alias("bytes"),
            F.sum(when(is_index_file, col("size")).otherwise(0)).alias("index_bytes"),
            _value_for_path(INDEX_MANIFEST, "file_path").alias("manifest_path"),
        )
    )


def diff_releases(files: DataFrame) -> DataFrame:
    """Count the files each release adds, removes and changes since its site's previous release."""
    inventory = describe_files(files)
    # Global row numbers identify previous releases without shuffling a whole site to one task.
    numbered, _ = number_rows(
        inventory.select(*RELEASE_KEY).distinct(), RELEASE_KEY, "_number"
    )
    previous_releases = numbered.select(
        "site",
        col("release_name").alias("previous_release"),
        expr("_number + 1 AS _number"),
    )
    releases = numbered.join(previous_releases, ["site", "_number"], "left").drop(
        "_number"
    )

    previous_files = inventory.select(
        "site",
        col("release_name").alias("previous_release"),
        "relative_path",
        col("sha256").alias("previous_sha256"),
    )
    baseline = lookup_join(previous_files, releases, ["site", "previous_release"]).drop(
        "previous_release"
    )
    new_hash = col("sha256")
    old_hash = col("previous_sha256")
    metrics = {
        "added": count_if(old_hash.isNull()),
        "removed": count_if(new_hash.isNull()),
        "changed": count_if(new_hash != old_hash),
        "unchanged": count_if(new_hash == old_hash),
        "upload_bytes": coalesce(
            F.sum(when(~new_hash.eqNullSafe(old_hash), col("size"))), lit(0)
        ),
    }
    differences = (
        inventory.join(baseline, [*RELEASE_KEY, "relative_path"], "full")
        .groupBy(*RELEASE_KEY)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return releases.join(differences, list(RELEASE_KEY))


def check_release_compatibility(files: DataFrame) -> DataFrame:
    """Check whether each release's documents, model, weights and index are compatible."""
    manifests = {
        "source": SOURCE_MANIFEST,
        "model": MODEL_MANIFEST,
        "index": INDEX_MANIFEST,
    }
    parsed = (
        _with_path_components(files)
        .groupBy(*RELEASE_KEY)
        .agg(
            *(
                _value_for_path(path, "content").alias(name)
                for name, path in manifests.items()
            )
        )
        .select(
            *RELEASE_KEY,
            pushdown_barrier(**{name: parse_json_file(name) for name in manifests}),
        )
    )
    key_list = concat(lit("["), json_text("source", "key"), lit("]"))
    index_ok = (
        is_package("index")
        & (json_number("index", "index", "ntotal") == json_number("source", "rows"))
        & json_equals(json_text("index", "index", "source-key-fields"), key_list)
        & (
            json_number("index", "index", "dimension")
            == json_number("source", "embedding", "dimension")
        )
    )
    declared_files = parsed.select(
        *RELEASE_KEY,
        json_equals(json_text("model"), json_text("source", "embedding")).alias(
            "model_ok"
        ),
        null_as_false(index_ok).alias("index_ok"),
        explode(_declared_files()).alias("claim"),
    ).withColumn("file_path", concat_ws("/", *RELEASE_KEY, "claim.path"))

    is_weights = col("claim.is_weights")
    matches_manifest = null_as_false(
        (col("sha256") == col("claim.sha256"))
        & (is_weights | (col("size") == col("claim.size")))
    )
    checks = ("documents_ok", "model_ok", "weights_ok", "index_ok")
    return (
        declared_files.join(
            files.select("file_path", "size", "sha256"), "file_path", "left"
        )
        .groupBy(*RELEASE_KEY, "model_ok", "index_ok")
        .agg(
            null_as_false(bool_and(when(~is_weights, matches_manifest))).alias(
                "documents_ok"
            ),
            null_as_false(bool_and(when(is_weights, matches_manifest))).alias(
                "weights_ok"
            ),
        )
        .select(*RELEASE_KEY, *checks, least(*checks).alias("compatible"))
    )


def _declared_files() -> Column:
    """Return the document and model weight files declared in a release's manifests.

    A source manifest lists a single document file under ``object``, or several under ``objects``.
    """

    def build_entry(
        is_weights: bool, path: Column, size: Column, sha256: Column
    ) -> Column:
        values = {
            "is_weights": lit(is_weights),
            "path": path,
            "size": size,
            "sha256": sha256,
        }
        return struct(*(value.alias(name) for name, value in values.items()))

    single_object = json_member("source", "object")
    documents = transform(
        coalesce(
            when(single_object.isNull(), json_list("source", "objects")),
            array(single_object),
        ),
        lambda entry: build_entry(
            False,
            json_string(entry, "path"),
            json_integer(entry, "size"),
            json_string(entry, "sha256"),
        ),
    )
    weights = build_entry(
        True,
        concat(lit(f"{MODEL_FOLDER}/"), json_string("model", "onnx-file")),
        lit(None).cast("bigint"),
        json_string("model", "onnx-sha256"),
    )
    return concat(documents, array(weights))
