"""Cosine distance operations on task-local matrices.

Distances are computed in double precision and rounded before comparison, so results do not depend
on row batching or on the BLAS library's summation order.
"""

from collections.abc import Iterator

import numpy as np

from nearlake.errors import ArtifactMismatchError

DISTANCE_DECIMALS = 6

# Distances are computed in tiles of 8 MiB of doubles, with a minimum row count for BLAS efficiency.
_TILE_CELLS = 1 << 20
_MIN_TILE_ROWS = 64

_TINY = np.finfo(np.float64).tiny
_POSITION_BITS = 32


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    require_same_dimension(left, right)
    return np.einsum("ij,ij->i", left, right)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    matrix = np.asarray(matrix, np.float64)
    return np.sqrt(row_dots(matrix, matrix))


def normalize_rows(matrix: np.ndarray, min_norm: float = _TINY) -> np.ndarray:
    """L2-normalize each row in double precision; zero rows stay zero."""
    matrix = np.asarray(matrix, np.float64)
    return matrix / np.maximum(row_norms(matrix), min_norm)[:, None]


def round_distances(
    distances: np.ndarray, decimals: int = DISTANCE_DECIMALS
) -> np.ndarray:
    """Round distances for comparison and output, clamping negative floating-point error to zero."""
    return np.round(np.maximum(distances, 0.0), decimals)


def scatter_add_rows(totals: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add each of `rows` to `totals` in place, at the corresponding row index in `indices`."""
    width = totals.shape[1]
    np.add.at(
        totals.reshape(-1),
        (indices[:, None] * width + np.arange(width)).ravel(),
        rows.ravel(),
    )


def rows_per_tile(width: int) -> int:
    """Return the number of rows in a tile with `width` columns."""
    return max(_MIN_TILE_ROWS, _TILE_CELLS // max(width, 1))


def iter_tiles(rows: np.ndarray, width: int) -> Iterator[np.ndarray]:
    height = rows_per_tile(width)
    return (rows[start : start + height] for start in range(0, len(rows), height))


def require_same_dimension(vectors: np.ndarray, reference: np.ndarray) -> None:
    if vectors.shape[1] != reference.shape[1]:
        raise ArtifactMismatchError(
            f"got vectors of dimension {vectors.shape[1]}, not {reference.shape[1]}"
        )


def float32_distance_tolerance(
    dimension: int, decimals: int = DISTANCE_DECIMALS
) -> float:
    """Return the gap above which float32 distances sort the same as their exact, rounded values."""
    return 1.1 * (dimension + 8) * float(np.finfo(np.float32).eps) + 10.0**-decimals


def nearest_centre(
    points: np.ndarray, centroids: np.ndarray, decimals: int = DISTANCE_DECIMALS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index and distance. Inputs must be unit vectors.

    Ties go to the lower index. Points are assigned in float32, which is twice as fast, and
    recomputed in float64 if the margin over the second-nearest is within the worst-case error.
    """
    require_same_dimension(points, centroids)
    if len(points) < _MIN_TILE_ROWS:
        distances = round_distances(1 - points @ centroids.T, decimals)
        return distances.argmin(axis=1), distances.min(axis=1)
    tolerance = float32_distance_tolerance(points.shape[1], decimals)
    centroids_f32 = centroids.astype(np.float32)
    nearest = np.empty(len(points), np.int64)
    margins = np.empty(len(points))
    for rows in iter_tiles(np.arange(len(points)), len(centroids)):
        similarities = points[rows].astype(np.float32) @ centroids_f32.T
        max_indices = np.arange(len(rows)), similarities.argmax(axis=1)
        max_similarities = similarities[max_indices]
        similarities[max_indices] = -np.inf
        nearest[rows], margins[rows] = max_indices[
            1
        ], max_similarities - similarities.max(axis=1)
    for rows in iter_tiles(np.flatnonzero(margins <= tolerance), len(centroids)):
        nearest[rows] = round_distances(
            1 - points[rows] @ centroids.T, decimals
        ).argmin(axis=1)
    return nearest, round_distances(1 - row_dots(points, centroids[nearest]), decimals)


def rank_centres(
    points: np.ndarray, centroids: np.ndarray, k: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's `k` nearest centroids, nearest first.

    Inputs must be unit vectors. Distance and index are packed into one integer sort key, so ties
    go to the lower index.
    """
    require_same_dimension(points, centroids)
    scale = 10**DISTANCE_DECIMALS
    key_chunks = []
    for tile in iter_tiles(points, len(centroids)):
        distances = tile @ centroids.T
        np.subtract(1, distances, out=distances)
        distances *= scale
        sort_keys = np.rint(distances, out=distances).astype(np.int64)
        sort_keys <<= _POSITION_BITS
        sort_keys += np.arange(len(centroids))
        if k is not None and k < len(centroids):
            sort_keys.partition(k - 1, axis=1)
        key_chunks.append(np.sort(sort_keys[:, :k], axis=1))
    sort_keys = np.concatenate(key_chunks)
    return (
        sort_keys & ((1 << _POSITION_BITS) - 1),
        (sort_keys >> _POSITION_BITS) / scale,
    )
