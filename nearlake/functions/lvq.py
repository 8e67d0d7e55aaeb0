"""LVQ8 quantization: one byte per dimension, scaled between each vector's minimum and maximum.

Based on Aguerrebere et al., "Similarity Search in the Blink of an Eye with Compressed Indices"
(PVLDB 2023). The dataset mean is not subtracted, so each code is independent of other rows and
stays valid when the corpus changes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from nearlake.functions.batches import (
    ColumnLike,
    apply_arrow_udf,
    to_lists,
    to_matrix,
    to_packed,
    to_struct,
)
from nearlake.functions.geometry import (
    require_same_dimension,
    round_distances,
    row_dots,
    normalize_rows,
)

CODE_COLUMNS = ("lo", "scale", "code")
CODE_SCHEMA = "lo float, scale float, code binary"

_STEPS = 255


def quantize(vectors: np.ndarray) -> dict[str, pa.Array]:
    """Quantize a float64 matrix into ``lo``, ``scale`` and ``code`` columns."""
    lo = vectors.min(axis=1)
    scale = (vectors.max(axis=1) - lo) / _STEPS
    levels = vectors - lo[:, None]
    levels /= np.where(scale > 0, scale, 1.0)[:, None]
    levels += 0.5
    return {
        "lo": pa.array(lo.astype(np.float32)),
        "scale": pa.array(scale.astype(np.float32)),
        "code": to_packed(levels, "u1"),
    }


def dequantize(
    lo: pa.Array, scale: pa.Array, code: pa.Array, dtype: type = np.float64
) -> np.ndarray:
    """Reconstruct vectors from their codes without renormalizing, in float64 by default."""
    vectors = to_matrix(code, "u1").astype(dtype)
    vectors *= np.asarray(scale, dtype)[:, None]
    vectors += np.asarray(lo, dtype)[:, None]
    return vectors


def _lvq8_encode(vectors: pa.Array) -> pa.Array:
    return to_struct(**quantize(normalize_rows(to_matrix(vectors))))


def _lvq8_decode(lo: pa.Array, scale: pa.Array, code: pa.Array) -> pa.Array:
    return to_lists(dequantize(lo, scale, code))


def _lvq8_error(vectors: pa.Array) -> pa.Array:
    normalized = normalize_rows(to_matrix(vectors))
    quantized = quantize(normalized)
    errors = dequantize(**quantized) - normalized
    return to_struct(
        mean_squared=row_dots(errors, errors) / errors.shape[1],
        max_abs=np.abs(errors).max(axis=1),
        scale=quantized["scale"],
    )


def _lvq_distance(
    queries: pa.Array, lo: pa.Array, scale: pa.Array, code: pa.Array
) -> pa.Array:
    unit_queries = normalize_rows(to_matrix(queries))
    decoded = dequantize(lo, scale, code)
    require_same_dimension(unit_queries, decoded)
    return pa.array(
        round_distances(row_dots(unit_queries - decoded, unit_queries - decoded) / 2)
    )


def lvq8_encode(vector: ColumnLike) -> Column:
    """L2-normalize and quantize `vector` into a struct of ``lo``, ``scale`` and ``code``."""
    return apply_arrow_udf(_lvq8_encode, CODE_SCHEMA, vector)


def lvq8_decode(
    lo: ColumnLike = "lo", scale: ColumnLike = "scale", code: ColumnLike = "code"
) -> Column:
    """Reconstruct a vector as ``lo + scale * byte`` for each dimension."""
    return apply_arrow_udf(_lvq8_decode, "array<double>", lo, scale, code)


def lvq8_error(vector: ColumnLike) -> Column:
    """Return a vector's ``mean_squared`` and ``max_abs`` quantization error, and its ``scale``."""
    return apply_arrow_udf(
        _lvq8_error, "mean_squared double, max_abs double, scale float", vector
    )


def lvq_distance(
    query: ColumnLike,
    lo: ColumnLike = "lo",
    scale: ColumnLike = "scale",
    code: ColumnLike = "code",
) -> Column:
    """Return half the squared L2 distance between the normalized query and a quantized vector.

    The result is rounded to six decimals, is never negative, and equals the cosine distance up to
    quantization error.
    """
    return apply_arrow_udf(_lvq_distance, "double", query, lo, scale, code)
