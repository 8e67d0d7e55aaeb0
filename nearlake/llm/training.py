"""Holdout splitting and stratified sampling for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import crc32

from nearlake.functions.batches import ColumnLike, column
from nearlake.functions.expressions import constant_at, hash_fraction, index_of
from nearlake.operators.ordering import top_k
from nearlake.runtime import collect_bounded

MAX_CLASSES = 256

_OVERSAMPLING = 2


def held_out(key: ColumnLike, num_folds: int = 5) -> Column:
    """Check whether a row is in the holdout fold (fold 0), by the CRC-32 of its key as a string."""
    return crc32(column(key).cast("string")) % num_folds == 0


def class_sizes(df: DataFrame) -> dict[str, int]:
    """Return the row count for each value of the string column ``label``, sorted by label."""
    counts = collect_bounded(
        df.groupBy("label").count(), MAX_CLASSES, "the set of labels"
    )
    return dict(sorted(zip(counts["label"].to_pylist(), counts["count"].to_pylist())))


def sample_per_class(
    df: DataFrame, class_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to `limit` distinct rows per ``label``, numbered from 1 in the ``draw`` column.

    Sampling is hash-based, so the result does not depend on partitioning. Rows are downsampled
    before the shuffle, so a large class is never shuffled in full.
    """
    fractions = [_OVERSAMPLING * limit / count for count in class_counts.values()]
    row_hash = hash_fraction(0, *df.columns)
    sampled_df = df.filter(
        row_hash
        < constant_at(fractions, "double", index_of(list(class_counts), "label"))
    )
    return top_k(sampled_df.distinct(), limit, ["label"], [row_hash], "draw")
