"""Joins that minimize shuffling for small key sets and handle key skew."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from nearlake.functions.expressions import is_in, in_covering_ranges

ROWS_PER_SLICE = 200_000

# A key outside the 1,000 most frequent has at most about 0.1% of the rows, so it needs no salting.
_MAX_HOT_KEYS = 1000
_MAX_BROADCAST_KEYS = 1_000_000
_MAX_AUTO_BROADCAST_ROWS = 10_000_000


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    return broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows of `df` with a match in `keys`, broadcasting small key sets to avoid a shuffle."""
    return df.join(_broadcast_if_small(keys), keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows of `df` with no match in `keys`, broadcasting small key sets to avoid a shuffle."""
    return df.join(_broadcast_if_small(keys), keys.columns, "left_anti")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SLICE,
    sorted_by_key: bool = False,
) -> DataFrame:
    """Inner or left join `df` to a `lookup` table that has only a few rows per join key.

    The keys of `df` are counted first, so it should be cheap to rescan. If there are few keys,
    `lookup` is filtered to them before any shuffle, and if it is `sorted_by_key` its scan skips the
    ranges between them. Keys with more than `rows_per_slice` rows are salted across multiple tasks,
    and only their lookup rows are replicated.
    """
    key = list(key)
    keys = df.select(*key).dropna()
    counts = keys.groupingSets([key, []], *key).agg(count("*").alias("_rows"))
    counts_with_total = counts.orderBy(desc("_rows")).limit(_MAX_HOT_KEYS + 1).toArrow()
    top_keys = counts_with_total.drop_null()
    total_rows = pc.max(counts_with_total["_rows"]).as_py() or 0

    if all(pa.types.is_integer(top_keys[name].type) for name in key):
        if top_keys.num_rows < _MAX_HOT_KEYS:
            for name in key:
                lookup = lookup.filter(
                    is_in(name, pc.unique(top_keys[name]).to_pylist())
                )
        elif total_rows <= _MAX_BROADCAST_KEYS:
            if sorted_by_key:
                lookup = lookup.filter(
                    in_covering_ranges(key[0], keys.toArrow()[0].to_numpy())
                )
            lookup = lookup.join(broadcast(keys), key, "left_semi")

    is_skewed = sum(top_keys["_rows"].to_pylist()) > rows_per_slice
    if is_skewed and total_rows <= _MAX_AUTO_BROADCAST_ROWS:
        # Repeated keys compress so well that Spark might broadcast `df`. The few tasks that
        # read those keys from the lookup table would then produce most of the output.
        lookup = lookup.hint("merge")

    hot_keys = top_keys.filter(pc.field("_rows") > rows_per_slice)
    if hot_keys.num_rows == 0:
        return df.join(lookup, key, how)

    hot_keys = broadcast(df.sparkSession.createDataFrame(hot_keys, counts.schema))
    num_salts = coalesce(ceil(col("_rows") / rows_per_slice), lit(1))
    salt = pmod(xxhash64(*df.columns), num_salts)
    salted = df.join(hot_keys, key, "left").withColumn("_slice", salt)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated = lookup.join(hot_keys, key, "left").withColumn("_slice", all_salts)
    return (
        salted.drop("_rows")
        .join(replicated.drop("_rows"), [*key, "_slice"], how)
        .drop("_slice")
    )
