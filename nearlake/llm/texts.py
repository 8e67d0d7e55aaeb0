"""Shared utilities for text operators: size-bounded batch slicing, row keys and array helpers."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    xxhash64,
)

from nearlake.functions.batches import ColumnLike, column, lengths_to_offsets, to_lists
from nearlake.runtime import ship_library

WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 * SLICE_BYTES // 2


def sanitize_text(text: ColumnLike) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column(text), lit("")))


def utf8_bytes(text: ColumnLike) -> Column:
    """Cast text to binary, treating null as empty."""
    return coalesce(column(text).cast("binary"), lit(b""))


def word_count(text: ColumnLike) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(column(text), lit(WORD)), lit(0)).cast("bigint")


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of `df`."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def row_key(names: Sequence[str], key: str, text: str) -> dict[str, Column]:
    """Return two hash columns that form a join key, even if `key` is null or non-unique."""
    return dict(zip(names, (xxhash64(key), xxhash64(text)), strict=True))


def bounded_runs(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices whose `sizes` sum to at most `max_size`. An oversized row gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def bounded_slices(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of up to `max_size` bytes or list elements, without ever splitting a row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    return (values[rows] for rows in bounded_runs(sizes, max_size))


def apply_sliced_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    input_col: ColumnLike,
    max_size: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to `bounded_slices` so its memory use is independent of Spark's batch size.

    Also lowers the session's Arrow batch size limit unless it is already set, because by default
    each task holds several off-heap copies of a batch of up to 64 MB.
    """
    conf = SparkSession.active().conf
    conf.set(
        _BATCH_BYTES_CONFIG_KEY, conf.get(_BATCH_BYTES_CONFIG_KEY, None) or _BATCH_BYTES
    )

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from map(kernel, bounded_slices(values, max_size))

    ship_library()
    evaluate.__name__ = kernel.__name__.lstrip("_")
    return arrow_udf(evaluate, return_type)(input_col)


def python_values(values: pa.Array) -> list:
    """Convert many short strings to a list, avoiding ``to_pylist``'s Arrow scalar per value."""
    return values.to_numpy(zero_copy_only=False).tolist()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return, for each value, the length of the run of consecutive equal values containing it."""
    lengths = np.diff(np.flatnonzero(run_starts(values)), append=len(values))
    return np.repeat(lengths, lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct integers. Several times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_hash_lists(rows: Sequence[np.ndarray]) -> pa.Array:
    """Convert arrays of unsigned 64-bit hashes to an ``array<bigint>`` column."""
    flat = np.concatenate([np.empty(0, np.uint64), *rows])
    return to_lists(flat.view(np.int64), np.array([len(row) for row in rows], np.int64))


def from_hash_lists(lists: pa.Array) -> list[np.ndarray]:
    """Convert an ``array<bigint>`` column to unsigned hash arrays. Inverse of `to_hash_lists`."""
    flat = lists.flatten().to_numpy().view(np.uint64)
    return np.split(flat, lengths_to_offsets(lists.value_lengths().to_numpy())[1:])[:-1]
