"""Validate the integrity of a stored index against its manifest and source vectors."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from nearlake.functions.lvq import lvq_distance
from nearlake.operators.checks import check_row_count, filter_valid_rows
from nearlake.sources.files import file_digest
from nearlake.sources.index import Index

_ROUNDING_TOLERANCE = 1e-6


def audit_index(
    index: Index, vectors: DataFrame, column: str = "embedding"
) -> DataFrame:
    """Return one row per check with the number of items ``checked`` and ``faults`` found.

    A matching manifest only confirms the index's settings and size. This audit also detects
    modified files, missing, duplicate or wrongly bucketed postings, and codes that are stale
    because their source vectors changed.
    """
    count_check = check_row_count(index.postings(), index.ntotal).selectExpr(
        "'ntotal' AS check_name", "rows AS checked", "abs(rows - expected) AS faults"
    )
    report = count_check.union(_check_files(index)).union(
        _check_postings(index, vectors, column)
    )
    return report.withColumn("passed", col("faults") == 0)


def _check_files(index: Index) -> DataFrame:
    manifest_entries = [
        {"path": index.path(e["path"]), "sha256": e["sha256"]} for e in index.files
    ]
    files = index.spark.createDataFrame(pa.Table.from_pylist(manifest_entries))
    results = files.select(
        (file_digest("path")["sha256"] != col("sha256")).alias("altered")
    )
    return results.agg(lit("altered_file"), count("*"), count_if("altered"))


def _check_postings(index: Index, vectors: DataFrame, column: str) -> DataFrame:
    dimension = index.settings["dimension"]
    leaves = index.leaves().select("cid", col("cid_bucket").alias("_home"))
    postings = (
        index.postings()
        .join(leaves, "cid", "left")
        .groupBy(*index.key)
        .agg(
            count("*").alias("_copies"),
            bool_or(~col("_home").eqNullSafe(col("cid_bucket"))).alias("_misfiled"),
            F.min(struct("lo", "scale", "code")).alias("_coded"),
        )
    )
    source = filter_valid_rows(vectors.select(*index.key, column), column, dimension)
    quantization_error = lvq_distance(
        column, "_coded.lo", "_coded.scale", "_coded.code"
    )
    # An up-to-date code is within half a quantization step of its vector in every dimension.
    max_error = dimension * F.pow(col("_coded.scale") / 2, 2) / 2 + _ROUNDING_TOLERANCE
    has_vector = col(column).isNotNull()
    has_posting = col("_copies").isNotNull()
    # Each flag is null for keys that its check does not apply to.
    failure_flags = {
        "vector_without_posting": when(has_vector, ~has_posting),
        "posting_without_vector": when(has_posting, ~has_vector),
        "repeated_key": col("_copies") > 1,
        "wrong_bucket": col("_misfiled"),
        "stale_code": quantization_error > max_error,
    }
    flags_by_key = postings.join(source, index.key, "full").withColumns(failure_flags)
    counts = [
        struct(lit(name), count(name).alias("checked"), count_if(name).alias("faults"))
        for name in failure_flags
    ]
    return flags_by_key.agg(array(*counts).alias("checks")).select(inline("checks"))
