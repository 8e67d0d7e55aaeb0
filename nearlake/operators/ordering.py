"""Row numbering and ranking that avoid sorting a whole table in a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from nearlake.errors import require_positive
from nearlake.functions.batches import ColumnLike, lengths_to_offsets
from nearlake.functions.expressions import constant_at
from nearlake.runtime import checkpoint_frame

# monotonically_increasing_id is documented as the partition id above a 33-bit row counter.
_ROW_BITS = 33


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range partition and sort, adding the partition id ``_block`` and local row index ``_place``.

    Range bounds come from sampling and may differ between actions, so the result is checkpointed
    before any counts are computed from it.
    """
    row_id = col("_serial")
    sorted_df = checkpoint_frame(
        df.orderBy(*order_by).withColumn("_serial", monotonically_increasing_id())
    )
    return sorted_df.withColumns(
        {
            "_block": shiftright(row_id, _ROW_BITS).cast("int"),
            "_place": row_id.bitwiseAND((1 << _ROW_BITS) - 1),
        }
    ).drop("_serial")


def _partition_offsets(sorted_df: DataFrame, weight: Column) -> np.ndarray:
    """Return the cumulative weight before each partition, followed by the grand total.

    Only one value per partition is collected to the driver.
    """
    weights = dict(sorted_df.groupBy("_block").agg(F.sum(weight)).collect())
    return lengths_to_offsets(
        [weights.get(i, 0) for i in range(max(weights, default=-1) + 1)]
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers from `start`, ordered by the unique key `order_by`.

    Returns the numbered DataFrame, still sorted across partitions, and its row count.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    offsets = _partition_offsets(sorted_df, lit(1))
    row_number = constant_at(offsets + start, "bigint", "_block") + col("_place")
    return sorted_df.withColumn(output_col, row_number).drop("_block", "_place"), int(
        offsets[-1]
    )


def running_total(
    df: DataFrame, order_by: Sequence[str], weight_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column `weight_col`, excluding the current row."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_offset = constant_at(
        _partition_offsets(sorted_df, col(weight_col)), "bigint", "_block"
    )
    window = Window.partitionBy("_block").orderBy("_place")
    preceding_sum = F.sum(weight_col).over(window) - col(weight_col)
    return sorted_df.withColumn(output_col, partition_offset + preceding_sum).drop(
        "_block", "_place"
    )


def take_first(df: DataFrame, rows: int, order_by: str) -> DataFrame:
    """Return the first `rows` rows by the unique key `order_by`, for counts too large for ``limit``.

    Only the key column is sorted. The full table is filtered by a predicate pushed down to its scan.
    """
    require_positive(rows=rows)
    if df.count() <= rows:
        return df
    keys, _ = number_rows(df.select(order_by), [order_by], "_number")
    cutoff = keys.filter(col("_number") == rows - 1).collect()[0][order_by]
    return df.filter(col(order_by) <= cutoff)


def top_k(
    df: DataFrame,
    k: int,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    output_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    Spark also applies the limit map-side, so a large group is never shuffled in full.
    """
    require_positive(k=k)
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(col(output_col) <= k)
