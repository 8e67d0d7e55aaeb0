"""Vectorized conversions between Spark's Arrow batches and NumPy arrays.

A vector column is either ``array<float>`` or *packed*: the same little-endian floats in one
``binary`` value. Spark copies a packed vector in bulk instead of element by element, so vectors
are packed whenever they are cached, shuffled or passed between Python stages.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from nearlake.errors import CheckFailed
from nearlake.runtime import ship_library

# Small enough for a slice's matrices to fit in the CPU cache.
SLICE_ROWS = 1024

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def to_matrix(
    array: pa.Array | pa.ChunkedArray, packed_dtype: str = "<f4"
) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays or packed values to a matrix."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    is_packed = pa.types.is_binary(array.type) or pa.types.is_large_binary(array.type)
    length_range = pc.min_max(
        pc.binary_length(array) if is_packed else pc.list_value_length(array)
    )
    length = length_range["min"].as_py()
    if array.null_count or not length or length != length_range["max"].as_py():
        raise CheckFailed("vectors are missing or differ in dimension")
    if not is_packed:
        return (
            array.flatten().to_numpy(zero_copy_only=False).reshape(len(array), length)
        )
    fixed_width = array.cast(pa.binary(length))
    buffer = fixed_width.buffers()[1].slice(
        fixed_width.offset * length, len(fixed_width) * length
    )
    return np.frombuffer(buffer, packed_dtype).reshape(len(array), -1)


def to_packed(matrix: np.ndarray, packed_dtype: str = "<f4") -> pa.Array:
    """Pack each row of `matrix` into one binary value."""
    rows = np.ascontiguousarray(matrix, packed_dtype)
    row_type = pa.binary(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(row_type, len(rows), [None, pa.py_buffer(rows)]).cast(
        pa.binary()
    )


def to_lists(
    values: np.ndarray | pa.Array, lengths: np.ndarray | None = None
) -> pa.Array:
    """Build a list array from matrix rows, or by splitting flat `values` by `lengths`."""
    if lengths is None:
        values, lengths = values.ravel(), np.full(len(values), values.shape[1])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each value in the flattened `lists`."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct integer with the ascending indices at which it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def slices(
    batches: Iterable[pa.RecordBatch], max_rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def apply_arrow_udf(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *cols: ColumnLike,
    slice_rows: int = SLICE_ROWS,
) -> Column:
    """Apply `kernel` to slices of Arrow arrays. Rows with any null argument return null."""

    def evaluate(*arrays):
        batch = pa.record_batch(list(arrays), [str(i) for i in range(len(arrays))])
        non_null = batch.drop_null()
        results = [kernel(*chunk.columns) for chunk in slices([non_null], slice_rows)]
        if not results:
            return pa.nulls(batch.num_rows)
        if non_null.num_rows == batch.num_rows:
            return pa.concat_arrays(results)
        null_mask = np.any(
            [array.is_null().to_numpy(zero_copy_only=False) for array in arrays], 0
        )
        return pa.concat_arrays(results).take(
            pa.array(np.cumsum(~null_mask) - 1, mask=null_mask)
        )

    ship_library()
    evaluate.__name__ = kernel.__name__.lstrip("_")
    return arrow_udf(evaluate, return_type)(*cols)


def map_batches(
    frame: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this library to the executors and apply `task` with `DataFrame.mapInArrow`."""
    ship_library()
    return frame.mapInArrow(task, schema)
