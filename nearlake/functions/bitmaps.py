"""Bitmap encoding for sets of leaf clusters, with one bit per cid in ascending order.

Bitmaps have a fixed size per index, whether a query probes a few leaves or thousands.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from nearlake.functions.batches import list_parent_indices, to_matrix, to_packed


def to_bitmaps(subsets: Sequence[np.ndarray], cids: np.ndarray) -> pa.Array:
    """Encode each given subset of `cids` as a bitmap."""
    bits = np.zeros((len(subsets), len(cids)), bool)
    row_indices = np.repeat(
        np.arange(len(subsets)), [len(subset) for subset in subsets]
    )
    bits[row_indices, cids.searchsorted(np.concatenate(subsets))] = True
    return to_packed(np.packbits(bits, axis=1), "u1")


def bitmaps_to_mask(bitmaps: pa.Array, cids: np.ndarray) -> np.ndarray:
    """Unpack bitmaps into a boolean mask with one row per bitmap and one column per cid."""
    return np.unpackbits(to_matrix(bitmaps, "u1"), axis=1, count=len(cids)).view(bool)


def contains_any(bitmaps: pa.Array, cid_lists: pa.Array, cids: np.ndarray) -> pa.Array:
    """Return whether each bitmap contains any cid from the corresponding list."""
    row_indices = list_parent_indices(cid_lists)
    is_set = bitmaps_to_mask(bitmaps, cids)[
        row_indices, cids.searchsorted(cid_lists.flatten().to_numpy())
    ]
    return pa.array(np.bincount(row_indices[is_set], minlength=len(bitmaps)) > 0)
