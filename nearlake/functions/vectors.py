"""Validation and arithmetic for vector columns."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    coalesce,
    exists,
    get,
    greatest,
    isnull,
    lit,
    log,
    size,
    transform,
    when,
    zip_with,
)

from nearlake.functions.batches import (
    ColumnLike,
    apply_arrow_udf,
    column,
    to_lists,
    to_matrix,
    to_packed,
)
from nearlake.functions.geometry import (
    round_distances,
    row_dots,
    row_norms,
    normalize_rows,
)

DIMENSION = 384
MIN_NORM = 1e-12

USABLE = "usable"
ZERO = "zero"


def is_usable(vector: ColumnLike, dimension: int = DIMENSION) -> Column:
    """Return whether a vector is nonzero and consists of `dimension` finite values.

    Avoids lambdas, which Spark interprets, so that codegen can fuse the check with the scan.
    Relies on ``array_contains`` returning null for an array with nulls and no match, and on NaN
    comparing greater than any number.
    """
    max_abs = greatest(array_max(vector), -array_min(vector))
    no_null_or_inf = array_contains(vector, lit(math.inf).cast("float")).eqNullSafe(
        False
    )
    # The logarithm of zero is null, so one comparison rules out zero, infinity and NaN.
    return coalesce(
        (size(vector) == dimension) & no_null_or_inf & (log(max_abs) < math.inf),
        lit(False),
    )


def vector_status(vector: ColumnLike, dimension: int = DIMENSION) -> Column:
    """Return ``usable``, or the reason for the vector's first validation failure."""
    return (
        when(is_usable(vector, dimension), USABLE)
        .when(column(vector).isNull(), "missing")
        .when(size(vector) != dimension, "wrong_dimension")
        .when(exists(vector, isnull), "null_value")
        .when(exists(vector, lambda value: F.abs(value) >= math.inf), "not_finite")
        .otherwise(ZERO)
    )


def _pack(vectors: pa.Array) -> pa.Array:
    # Adding zero turns -0.0 into 0.0, so equal vectors serialize to identical bytes.
    return to_packed(to_matrix(vectors) + np.float32(0))


def _l2_norm(vectors: pa.Array) -> pa.Array:
    return pa.array(row_norms(to_matrix(vectors)))


def _l2_normalize(vectors: pa.Array) -> pa.Array:
    return to_lists(normalize_rows(to_matrix(vectors), MIN_NORM).astype(np.float32))


def _cosine_distance(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(
        round_distances(
            1
            - row_dots(
                normalize_rows(to_matrix(left)), normalize_rows(to_matrix(right))
            )
        )
    )


def pack(vector: ColumnLike) -> Column:
    """Pack a vector into one binary value. The Arrow UDFs here accept packed or array input."""
    return apply_arrow_udf(_pack, "binary", vector)


def l2_norm(vector: ColumnLike) -> Column:
    """Compute the Euclidean norm in double precision."""
    return apply_arrow_udf(_l2_norm, "double", vector)


def l2_normalize(vector: ColumnLike) -> Column:
    """Divide a vector by ``max(norm, 1e-12)``, so a zero vector stays zero."""
    return apply_arrow_udf(_l2_normalize, "array<float>", vector)


def cosine_distance(left: ColumnLike, right: ColumnLike) -> Column:
    """Compute 1 minus the cosine similarity of two vectors, rounded to six decimals."""
    return apply_arrow_udf(_cosine_distance, "double", left, right)


def mean_pool(states: ColumnLike, mask: ColumnLike) -> Column:
    """Average the token states selected by the attention mask; return zeros if there are none."""
    masked_states = zip_with(
        states,
        mask,
        lambda state, weight: transform(state, lambda value: value * weight),
    )
    sums = aggregate(
        masked_states,
        transform(get(states, 0), lambda _: lit(0.0)),
        lambda acc, state: zip_with(acc, state, lambda left, right: left + right),
    )
    token_count = greatest(size(array_remove(mask, 0)), lit(1))
    divisors = array_repeat(token_count, size(get(states, 0)))
    return zip_with(sums, divisors, lambda value, count: (value / count).cast("float"))
