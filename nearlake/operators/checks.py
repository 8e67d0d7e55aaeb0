"""Data quality checks between build stages. Each has a reporting and a raising variant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import BinaryType

from nearlake.errors import CheckFailed
from nearlake.functions.vectors import DIMENSION, USABLE, ZERO, is_usable, vector_status

_MAX_EXAMPLE_ROWS = 3


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise `CheckFailed` with a few example rows if `invalid_df` is not empty."""
    # Unlike take(), this scans all partitions at once, which is faster when they are all empty.
    if examples := invalid_df.limit(_MAX_EXAMPLE_ROWS).toArrow().to_pylist():
        raise CheckFailed(f"{message}, such as {examples}")


def require_count(actual: int, expected: int, dataset_name: str) -> None:
    if actual != expected:
        raise CheckFailed(f"{dataset_name} has {actual} rows instead of {expected}")


def is_packed(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, BinaryType)


def filter_valid_rows(df: DataFrame, column: str, dimension: int) -> DataFrame:
    """Return the rows with a searchable vector. Packed vectors were validated on creation."""
    if is_packed(df, column):
        return df
    return df.filter(is_usable(column, dimension))


def filter_rejected_rows(df: DataFrame, column: str, dimension: int) -> DataFrame:
    """Return the rows that `filter_valid_rows` excludes, with a ``reason`` column."""
    if is_packed(df, column):
        return df.limit(0).withColumn("reason", lit(None).cast("string"))
    rejected_df = df.filter(~is_usable(column, dimension))
    return rejected_df.withColumn("reason", vector_status(column, dimension))


def require_usable(df: DataFrame, column: str, dimension: int) -> None:
    require_empty(
        filter_rejected_rows(df, column, dimension).drop(column), "unusable vectors"
    )


def require_nonzero(df: DataFrame, column: str, dimension: int) -> None:
    """Raise on all-zero packed vectors, the only invalid vectors an encoder can produce."""
    zero_vectors_df = df.filter(col(column) == lit(bytes(4 * dimension)))
    require_empty(
        zero_vectors_df.drop(column).withColumn("reason", lit(ZERO)), "unusable vectors"
    )


def check_row_count(df: DataFrame, expected: int) -> DataFrame:
    """Check the row count and return one row with ``rows``, ``expected`` and ``passed``."""
    row_count = F.count("*")
    return df.agg(
        row_count.alias("rows"),
        lit(expected).cast("bigint").alias("expected"),
        (row_count == expected).alias("passed"),
    )


def check_vectors(
    vectors_df: DataFrame,
    group_by: Sequence[str] = (),
    *,
    column: str = "embedding",
    key: str = "doc_id",
    dimension: int = DIMENSION,
    strict: bool = False,
) -> DataFrame:
    """Count vectors by group and validation status, with the minimum key as an example.

    If `strict` is set, raise on malformed vectors. Zero vectors are well-formed but not searchable.
    """
    report_df = vectors_df.groupBy(
        *group_by, vector_status(column, dimension).alias("verdict")
    ).agg(F.count("*").alias("vectors"), F.min(key).alias(f"first_{key}"))
    if strict:
        require_empty(
            report_df.filter(~col("verdict").isin(USABLE, ZERO)), "malformed vectors"
        )
    return report_df


def reconcile_stages(
    documents_df: DataFrame,
    vectors_df: DataFrame,
    *,
    column: str = "embedding",
    key: str = "doc_id",
    dimension: int = DIMENSION,
    expected_rows: int | None = None,
) -> DataFrame:
    """Return one row for each key with a missing document, missing vector or invalid vector.

    The result includes both tables' columns except the vector, which is validated and dropped
    before the shuffle. If `expected_rows` is set, raise unless both tables have that many rows.
    """
    row_counts = {
        "document_rows": documents_df.count(),
        "vector_rows": vectors_df.count(),
    }
    if expected_rows is not None:
        require_count(row_counts["document_rows"], expected_rows, "the document table")
        require_count(row_counts["vector_rows"], expected_rows, "the vector table")

    checked_df = vectors_df.withColumn("_usable", is_usable(column, dimension)).drop(
        column
    )
    problem = (
        when(col("_usable").isNull(), "no_vector")
        .when(col("_document").isNull(), "no_document")
        .when(~col("_usable"), "unusable_vector")
    )
    return (
        documents_df.withColumn("_document", lit(True))
        .join(checked_df, key, "full")
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .withColumns(
            {name: lit(count).cast("bigint") for name, count in row_counts.items()}
        )
        .drop("_document", "_usable")
    )
