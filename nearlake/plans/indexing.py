"""Build index packages from vector tables, and refresh, retrain or compact existing ones."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, struct, substring_index, when

from nearlake import storage
from nearlake.errors import InvalidOptionError, ArtifactMismatchError, require_positive
from nearlake.functions.expressions import pushdown_barrier
from nearlake.functions.lvq import CODE_COLUMNS, lvq8_decode
from nearlake.functions.vectors import DIMENSION, USABLE, pack, vector_status
from nearlake.layout import MANIFEST_NAME, QUARANTINE
from nearlake.models.codebook import Codebook
from nearlake.operators.assignment import encode_postings, posting
from nearlake.operators.checks import (
    is_packed,
    require_count,
    require_empty,
    require_nonzero,
    require_usable,
    filter_valid_rows,
)
from nearlake.operators.clustering import require_cluster_count, count_points_by_group
from nearlake.operators.hierarchy import standard_nlist, train_codebooks
from nearlake.operators.joins import anti_join
from nearlake.plans.publishing import copy_listed_files
from nearlake.runtime import cached, qualify_path, staged
from nearlake.sources.index import (
    Index,
    index_settings,
    key_fields,
    open_index,
    require_no_index,
    write_index,
    write_manifest,
)
from nearlake.sources.postings import (
    PostingFiles,
    count_by_leaf,
    read_posting_files,
    write_postings,
)
from nearlake.sources.tables import write_table


@contextmanager
def screened(
    vectors: DataFrame,
    key: Sequence[str],
    column: str,
    dimension: int,
    convert: Callable[[Column], Column],
    quarantine: str | None,
) -> Iterator[DataFrame]:
    """Validate `vectors` in one scan and yield the `key` and converted ``_value`` of valid rows.

    Rows are staged in shared storage, not on the executors, until the context exits.
    Invalid rows are written to `quarantine` with a ``reason``, or raise an error if it is None.
    """
    status_df = vectors.select(
        *key, column, pushdown_barrier(reason=vector_status(column, dimension))
    )
    is_valid = col("reason") == USABLE
    converted_df = status_df.withColumns(
        {
            "_value": convert(when(is_valid, col(column))),
            column: when(~is_valid, col(column)),
        }
    )
    with staged(converted_df) as staged_df:
        invalid_df = staged_df.filter(~is_valid).drop("_value")
        if quarantine is None:
            require_empty(invalid_df.drop(column), "unusable vectors")
        else:
            write_table(invalid_df, quarantine)
        yield staged_df.filter(is_valid).select(*key, "_value")


def _quarantine_path(folder: str, strict: bool) -> str | None:
    return (
        None
        if strict
        else storage.join(folder, storage.find_unused_name(folder, QUARANTINE))
    )


def index_with_codebook(
    vectors: DataFrame,
    codebook: Codebook,
    folder: str,
    *,
    column: str = "embedding",
    key: Sequence[str] = ("doc_id",),
    model: Mapping[str, Any] | None = None,
    strict: bool = False,
) -> Index:
    """Index `vectors` with an existing codebook, using one scan and one shuffle of the 8-bit codes.

    Invalid vectors are written to ``quarantine`` in `folder`, or raise an error if `strict` is set.
    """
    folder = qualify_path(vectors.sparkSession, folder)
    require_no_index(folder)
    if is_packed(vectors, column):
        with cached(encode_postings(vectors, codebook, key, column)) as postings:
            return write_index(postings, folder, codebook, key, model)

    def encode(vector: Column) -> Column:
        return posting(codebook, vector)

    quarantine_path = _quarantine_path(folder, strict)
    with screened(
        vectors, key, column, codebook.dimension, encode, quarantine_path
    ) as encoded_df:
        return write_index(
            encoded_df.select(*key, "_value.*"), folder, codebook, key, model
        )


def create_index(
    vectors: DataFrame | str,
    folder: str,
    *,
    column: str = "embedding",
    key: Sequence[str] = ("doc_id",),
    nlist: int | Callable[[int], int] = standard_nlist,
    dimension: int = DIMENSION,
    model: Mapping[str, Any] | None = None,
    strict: bool = False,
    allow_empty: bool = False,
    stored: bool = False,
    seed: int = 0,
    root_probes: int | None = None,
    spark: SparkSession | None = None,
) -> Index:
    """Train and write a cosine index with 8-bit codes from a DataFrame or table name.

    Table names are resolved in `spark`, which defaults to the active session. `nlist` is the number
    of leaves, or a function that derives it from the valid vector count. Invalid vectors are
    written to ``quarantine`` in `folder`, or raise an error if `strict` is set. An input with no
    valid vectors also raises an error unless `allow_empty` is set.

    Training makes many passes over the vectors, so they are first staged in a scratch table. This
    is skipped if they are packed and `stored` indicates that they are read directly from files.

    By default, each vector is assigned to its nearest leaf, regardless of the leaf count. Setting
    `root_probes` trades accuracy for speed: training routes vectors through the roots, and only
    the leaves of that many roots are compared.

    If `folder` already contains an index, return it if its settings and `model` match, and raise
    `ArtifactMismatchError` otherwise.
    """
    if isinstance(vectors, str):
        vectors = (spark or SparkSession.active()).table(vectors)
    fields = key_fields(vectors, key)
    folder = qualify_path(vectors.sparkSession, folder)
    if not callable(nlist):
        require_positive(nlist=nlist)

    def resolve_nlist(row_count: int) -> int:
        if row_count == 0 and allow_empty:
            return 1
        leaf_count = nlist(row_count) if callable(nlist) else nlist
        require_cluster_count("nlist", leaf_count, row_count)
        return leaf_count

    if storage.exists(storage.join(folder, MANIFEST_NAME)):
        if strict:
            require_usable(vectors, column, dimension)
        row_count = filter_valid_rows(vectors, column, dimension).count()
        expected_settings = index_settings(
            dimension, resolve_nlist(row_count), fields, row_count
        )
        return _reuse_index(
            open_index(vectors.sparkSession, folder), expected_settings, model
        )

    if is_packed(vectors, column):
        input_df = vectors.select(*key, col(column).alias("_value"))
        input_context = nullcontext(input_df) if stored else staged(input_df)
    else:
        input_context = screened(
            vectors, key, column, dimension, pack, _quarantine_path(folder, strict)
        )
    with input_context as packed_df:
        if strict and is_packed(vectors, column):
            require_nonzero(packed_df, "_value", dimension)
        points = packed_df.select(
            *key, lit(0).alias("_group"), col("_value").alias("_vector")
        )
        counts = count_points_by_group(points)
        leaf_count = resolve_nlist(int(counts.rows[0]))
        (codebook,) = train_codebooks(
            points, counts, [leaf_count], dimension, seed, bool(root_probes)
        )
        return index_points(points, codebook, folder, key, model, root_probes)


def index_points(
    points: DataFrame,
    trained_codebook: Codebook,
    folder: str,
    key: Sequence[str],
    model: Mapping[str, Any] | None = None,
    root_probes: int | None = None,
) -> Index:
    """Index a codebook's training points using the 8-bit leaf centroids probed at query time."""
    codebook = trained_codebook.as_stored()
    postings = encode_postings(points, codebook, key, "_vector", root_probes)
    with cached(postings):
        return write_index(postings, folder, codebook, key, model)


def _reuse_index(
    index: Index, expected: Mapping[str, Any], model: Mapping[str, Any] | None
) -> Index:
    actual, expected = {**index.settings, "model": index.model}, {
        **expected,
        "model": model,
    }
    if mismatches := [
        name for name in actual | expected if actual.get(name) != expected.get(name)
    ]:
        raise ArtifactMismatchError(
            f"{index.manifest_path} differs from the requested index in {mismatches}"
        )
    return index


def _find_affected_files(index: Index, keys: DataFrame) -> list[dict[str, Any]]:
    """Return manifest entries of posting files containing any of `keys`. Reads only key columns."""
    key_files = index.postings(with_file=True).select(
        *index.key, substring_index("file", "/", -2)
    )
    paths = {
        path
        for (path,) in key_files.join(keys, index.key)
        .drop(*index.key)
        .distinct()
        .collect()
    }
    return [
        e
        for e in index.posting_files.files
        if "/".join(e["path"].split("/")[-2:]) in paths
    ]


def refresh_index(
    index: Index,
    change_set: DataFrame,
    folder: str | None = None,
    *,
    column: str = "embedding",
    expected_rows: int | None = None,
) -> Index:
    """Apply upserts and deletes as a new copy-on-write version of `index`, reusing its codebook.

    `change_set` has one row per changed key, with the new vector or null for a delete. Only files
    containing a changed key are rewritten; the rest are copied to `folder`. If `folder` is None,
    a new manifest is written next to the old one and both versions share the unchanged files.
    """
    spark = index.spark
    codebook = index.placing_codebook
    index_dir = storage.parent(index.manifest_path)
    if folder is not None:
        require_no_index(folder := qualify_path(spark, folder))
    changed_keys = change_set.select(*index.key)
    upserts = change_set.dropna(subset=[column])
    require_usable(upserts, column, codebook.dimension)

    affected_paths = {
        entry["path"] for entry in _find_affected_files(index, changed_keys)
    }
    affected_df = read_posting_files(
        spark, list(map(index.path, affected_paths)), index.key_schema
    ).drop("file")
    unchanged_files = PostingFiles(
        [
            entry
            for entry in index.posting_files.files
            if entry["path"] not in affected_paths
        ],
        index.posting_files.cluster_rows - count_by_leaf(affected_df, codebook),
    )
    new_postings = encode_postings(upserts, codebook, index.key, column)
    with cached(
        anti_join(affected_df, changed_keys).unionByName(new_postings)
    ) as postings:
        if expected_rows is not None:
            row_count = postings.count() + int(unchanged_files.cluster_rows.sum())
            require_count(row_count, expected_rows, "the refreshed index")
        all_files = unchanged_files + write_postings(
            postings, folder or index_dir, codebook, index.key
        )

    hierarchy = index.manifest["hierarchy"]
    fields = index.settings["source-key-fields"]
    if folder is not None:
        files_to_copy = [
            hierarchy["roots"],
            hierarchy["centroids"],
            *unchanged_files.files,
        ]
        copy_listed_files(spark, [(index_dir, folder, files_to_copy)])
    path = storage.join(
        folder or index_dir,
        storage.find_unused_name(folder or index_dir, "manifest", ".json"),
    )
    manifest = write_manifest(
        path, codebook.dimension, fields, hierarchy, all_files, embedding=index.model
    )
    return Index(spark, path, manifest, codebook)


def retrain_index(
    index: Index,
    folder: str,
    nlist: int | Callable[[int], int] = standard_nlist,
    seed: int = 0,
) -> Index:
    """Train a new codebook to replace a stale one, and write the reassigned postings to `folder`.

    Published datasets have no full-precision vectors, so training uses the decoded codes. The
    codes themselves do not change, so retraining can be repeated without losing precision.
    """
    require_no_index(folder)
    leaf_count = nlist(index.ntotal) if callable(nlist) else nlist
    require_cluster_count("nlist", leaf_count, index.ntotal)
    codes = index.postings().drop("cid", "cid_bucket")
    # Codes are a quarter of the size of the vectors, so decoding each pass is cheaper than caching.
    points = codes.withColumns({"_group": lit(0), "_vector": pack(lvq8_decode())})
    counts = count_points_by_group(
        codes.withColumns({"_group": lit(0), "_vector": col("code")})
    )
    (trained_codebook,) = train_codebooks(
        points, counts, [leaf_count], index.settings["dimension"], seed
    )

    codebook = trained_codebook.as_stored()
    assignment = posting(codebook, lvq8_decode())
    reassigned_df = codes.withColumns(
        {"cid": assignment["cid"], "cid_bucket": assignment["cid_bucket"]}
    )
    with cached(reassigned_df) as postings:
        return write_index(postings, folder, codebook, index.key, index.model)


def merge_segments(
    segments: Sequence[Index], documents: DataFrame | None = None
) -> DataFrame:
    """Union `segments` and deduplicate by key, keeping the posting from the latest segment.

    ``copies`` is the number of postings per key before deduplication. If `documents` is given,
    keys with no matching document are dropped.
    """
    if not segments:
        raise InvalidOptionError("there are no segments to merge")
    first = segments[0]
    for segment in segments[1:]:
        segment.require_codebook(first.codebook)
        if (segment.key_schema, segment.model) != (first.key_schema, first.model):
            raise ArtifactMismatchError(
                f"{segment.manifest_path} has another key or model than the others"
            )

    segment_dfs = (
        s.postings().withColumn("_segment", lit(i)) for i, s in enumerate(segments)
    )
    latest_posting = max_by(struct("cid", "cid_bucket", *CODE_COLUMNS), "_segment")
    merged_df = (
        reduce(DataFrame.unionByName, segment_dfs)
        .groupBy(*first.key)
        .agg(latest_posting.alias("_posting"), count("*").cast("int").alias("copies"))
        .select(*first.key, "_posting.*", "copies")
    )
    if documents is None:
        return merged_df
    return merged_df.join(documents.select(*first.key), first.key)


def write_merged(merged_df: DataFrame, segments: Sequence[Index], folder: str) -> Index:
    """Write the materialized or cached result of `merge_segments` as a single index."""
    first = segments[0]
    codebook = replace(
        first.codebook, is_coded=all(s.is_placed_by_codes for s in segments)
    )
    return write_index(
        merged_df.drop("copies"), folder, codebook, first.key, first.model
    )


def compact_segments(
    segments: Sequence[Index], folder: str, documents: DataFrame | None = None
) -> Index:
    """Compact `segments` into a new index without modifying them."""
    with staged(merge_segments(segments, documents)) as merged_df:
        return write_merged(merged_df, segments, folder)
