"""Repair a corrupted index from its source vectors without retraining."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, isnull, length, when

from nearlake import storage
from nearlake.functions.batches import apply_arrow_udf, to_matrix
from nearlake.functions.expressions import pushdown_barrier, null_as_false
from nearlake.functions.geometry import row_dots, normalize_rows
from nearlake.functions.lvq import CODE_COLUMNS, lvq8_decode, dequantize
from nearlake.functions.vectors import pack
from nearlake.layout import MANIFEST_NAME
from nearlake.models.codebook import MAX_LEAVES, Codebook
from nearlake.operators.assignment import encode_postings
from nearlake.operators.checks import require_count, filter_valid_rows
from nearlake.operators.joins import lookup_join
from nearlake.operators.ordering import top_k
from nearlake.runtime import (
    collect_bounded,
    materialize,
    qualify_path,
    broadcast_model,
    staged,
)
from nearlake.sources.index import (
    Index,
    key_fields,
    open_index,
    require_no_index,
    write_codebook,
    write_manifest,
)
from nearlake.sources.postings import write_postings

# Maximum element-wise difference allowed between model runtimes, before quantization.
RUNTIME_TOLERANCE = 0.002
# Runtime differences can assign a vector to a leaf up to this much farther than its nearest one.
LEAF_TOLERANCE = 0.01


@dataclass(frozen=True)
class RepairResult:
    """The repaired `index` and, in `kept`, the document and ``kept_posting_id`` of reused rows."""

    index: Index
    kept: DataFrame


def _check_against_source(codebook: Codebook, vector: Column) -> Column:
    broadcast_codebook = broadcast_model(codebook)

    def check_batch(
        vectors: pa.Array, cids: pa.Array, *code_arrays: pa.Array
    ) -> pa.Array:
        local_codebook = broadcast_codebook.value
        points = normalize_rows(to_matrix(vectors))
        error = np.abs(dequantize(*code_arrays) - points).max(axis=1)
        outdated = error > np.asarray(code_arrays[1]) / 2 + RUNTIME_TOLERANCE
        assigned_distance = 1 - row_dots(
            points, local_codebook.leaves[np.searchsorted(local_codebook.cids, cids)]
        )
        misassigned = (
            assigned_distance > local_codebook.assign(points)[1] + LEAF_TOLERANCE
        )
        return pa.array(
            np.where(outdated, "outdated", "wrong_cluster"),
            mask=~outdated & ~misassigned,
        )

    return apply_arrow_udf(check_batch, "string", vector, "cid", *CODE_COLUMNS)


def diagnose_postings(
    postings: DataFrame, files: DataFrame, codebook: Codebook, source_df: DataFrame
) -> DataFrame:
    """Add a ``fault`` column with the first check that each posting fails, or null if it is valid.

    - ``unlisted``: its file is not in `files`.
    - ``misfiled``: its leaf is unknown, or outside the file's bucket or ``cid`` range.
    - ``unreadable``: its code is null or the wrong length, or ``lo`` or ``scale`` is not finite.
    - ``orphan``: it has no packed ``embedding`` in `source_df`.
    - ``outdated``: its decoded vector does not match that embedding.
    - ``wrong_cluster``: another leaf is nearer by more than `LEAF_TOLERANCE`.
    """
    leaves = pa.table({"cid": codebook.cids, "cid_bucket": codebook.buckets})
    file_ranges = files.selectExpr(
        "file_id", "cid_bucket AS file_bucket", "min_cid", "max_cid"
    )
    joined_df = (
        lookup_join(postings, file_ranges, ["file_id"], "left")
        .join(broadcast(postings.sparkSession.createDataFrame(leaves)), "cid", "left")
        .join(source_df, "doc_id", "left")
    )
    in_correct_file = expr(
        "cid_bucket = file_bucket AND cid BETWEEN min_cid AND max_cid"
    )
    is_finite = (F.abs("lo") < np.inf) & (F.abs("scale") < np.inf)
    structural_fault = (
        when(isnull("file_bucket"), "unlisted")
        .when(~null_as_false(in_correct_file), "misfiled")
        .when(
            ~null_as_false(is_finite & (length("code") == codebook.dimension)),
            "unreadable",
        )
        .when(isnull("embedding"), "orphan")
    )
    vector_fault = _check_against_source(
        codebook, when(structural_fault.isNull(), col("embedding"))
    )
    fault = pushdown_barrier(fault=coalesce(structural_fault, vector_fault))
    return joined_df.select(*postings.columns, "cid_bucket", fault)


def repair_index(
    postings: DataFrame,
    files: DataFrame,
    leaves: DataFrame,
    vectors: DataFrame,
    folder: str,
) -> RepairResult:
    """Write an index with one posting per valid vector, reusing the 8-bit `leaves` unchanged.

    Each document keeps its valid posting with the lowest ``posting_id``. Only documents without a
    valid posting are re-encoded.
    """
    spark, key = postings.sparkSession, ["doc_id"]
    require_no_index(folder := qualify_path(spark, folder))
    decoded_leaves = leaves.withColumns(
        {"root_id": col("cid_bucket"), "centroid": lvq8_decode()}
    )
    codebook = replace(Codebook.from_tables(decoded_leaves), is_coded=True)
    valid_vectors = filter_valid_rows(vectors, "embedding", codebook.dimension)

    with staged(
        valid_vectors.select(*key, pack("embedding").alias("embedding"))
    ) as source_df:
        valid_postings = diagnose_postings(postings, files, codebook, source_df).filter(
            isnull("fault")
        )
        reused_df = materialize(top_k(valid_postings, 1, key, ["posting_id"]))
        new_df = materialize(
            encode_postings(source_df.join(reused_df, key, "left_anti"), codebook)
        )
        output_files = write_postings(
            new_df.union(reused_df.select(new_df.columns)), folder, codebook, key
        )
        require_count(
            int(output_files.cluster_rows.sum()),
            source_df.count(),
            "the repaired index",
        )

    leaf_codes = collect_bounded(
        leaves.select("cid", "cid_bucket", *CODE_COLUMNS), MAX_LEAVES, "leaves"
    )
    hierarchy = write_codebook(codebook, folder, leaf_codes.sort_by("cid"))
    path = storage.join(folder, MANIFEST_NAME)
    write_manifest(
        path, codebook.dimension, key_fields(new_df, key), hierarchy, output_files
    )
    return RepairResult(
        open_index(spark, path),
        reused_df.selectExpr(*key, "posting_id AS kept_posting_id"),
    )
