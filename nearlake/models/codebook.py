"""Two-level index codebook: leaf clusters with contiguous ids under each root cluster."""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nearlake import storage
from nearlake.errors import CheckFailed
from nearlake.functions.batches import to_lists, to_matrix
from nearlake.functions.geometry import (
    scatter_add_rows,
    nearest_centre,
    rank_centres,
    normalize_rows,
)
from nearlake.functions.lvq import CODE_COLUMNS, quantize, dequantize
from nearlake.models.centres import Centres
from nearlake.runtime import collect_bounded

# Every task gets a copy of the codebook: at most 192 MiB at 384 dimensions.
MAX_LEAVES = 65_536


@dataclass(frozen=True, eq=False)
class Codebook:
    """Normalized leaf and root centroids, sorted by id. `buckets` holds each leaf's root id.

    `is_coded` is true if the leaves were dequantized from 8-bit codes, the only form in which an
    index stores them.
    """

    cids: np.ndarray
    buckets: np.ndarray
    leaves: np.ndarray
    root_ids: np.ndarray
    roots: np.ndarray
    is_coded: bool = False

    def __post_init__(self):
        if not (np.isfinite(self.leaves).all() and np.isfinite(self.roots).all()):
            raise CheckFailed("a centroid has a value that is not finite")
        if (np.diff(self.cids) <= 0).any():
            raise CheckFailed("two leaves have the same cid")
        if (np.diff(self.buckets) < 0).any():
            raise CheckFailed("the roots' leaf ranges overlap or are out of order")
        if not np.isin(self.buckets, self.root_ids).all():
            raise CheckFailed("a leaf names a root that does not exist")

    @classmethod
    def from_tables(
        cls, leaves_df: DataFrame, roots_df: DataFrame | None = None
    ) -> "Codebook":
        """Build a codebook from leaf and root DataFrames.

        `leaves_df` has columns ``cid, root_id, centroid`` and `roots_df` has ``root_id, centroid``.
        If `roots_df` is omitted, each root centroid is the normalized mean of its leaves.
        """
        selected_df = leaves_df.select("cid", "root_id", "centroid")
        table = collect_bounded(selected_df, MAX_LEAVES, "the leaf table").sort_by(
            "cid"
        )
        buckets = np.asarray(table["root_id"], np.int64)
        leaf_centroids = normalize_rows(to_matrix(table["centroid"]))
        if roots_df is not None:
            root_ids, root_centroids = collect_roots(roots_df)
        else:
            root_ids, root_indices = np.unique(buckets, return_inverse=True)
            root_centroids = np.zeros((len(root_ids), leaf_centroids.shape[1]))
            scatter_add_rows(root_centroids, root_indices, leaf_centroids)
        cids = np.asarray(table["cid"], np.int64)
        return cls(
            cids, buckets, leaf_centroids, root_ids, normalize_rows(root_centroids)
        )

    @classmethod
    def from_stored(cls, roots: pa.Table, leaves: pa.Table) -> "Codebook":
        """Rebuild a codebook from `to_stored` output, up to the leaves' quantization error."""
        return cls(
            np.asarray(leaves["cid"]),
            np.asarray(leaves["cid_bucket"]),
            normalize_rows(dequantize(*(leaves[name] for name in CODE_COLUMNS))),
            np.asarray(roots["root_id"]),
            normalize_rows(to_matrix(roots["centroid"])),
            is_coded=True,
        )

    def to_tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Return the leaf and root DataFrames. This is the inverse of `from_tables`."""
        leaves = {"cid": self.cids, "root_id": self.buckets, "centroid": self.leaves}
        roots = {"root_id": self.root_ids, "centroid": self.roots}
        for table in (leaves, roots):
            table["centroid"] = to_lists(table["centroid"].astype(np.float32))
        return spark.createDataFrame(pa.table(leaves)), spark.createDataFrame(
            pa.table(roots)
        )

    def to_stored(self) -> tuple[pa.Table, pa.Table]:
        """Return full-precision roots with their cid ranges, and leaves quantized to 8 bits."""
        offsets = self.cid_offsets
        roots = {
            "root_id": self.root_ids,
            "cid_begin": offsets[:-1],
            "cid_end": offsets[1:],
            "centroid": to_lists(self.roots.astype(np.float32)),
        }
        leaves = {"cid": self.cids, "cid_bucket": self.buckets, **quantize(self.leaves)}
        return pa.table(roots), pa.table(leaves)

    def as_stored(self) -> "Codebook":
        """Return the codebook as index readers see it, after 8-bit quantization of the leaves."""
        return replace(
            self,
            leaves=normalize_rows(dequantize(**quantize(self.leaves))),
            is_coded=True,
        )

    @cached_property
    def fingerprint(self) -> str:
        """A hash that is equal for codebooks whose postings can share an index."""
        codes = to_matrix(quantize(self.leaves)["code"], "u1")
        return storage.digest(
            part.tobytes() for part in (self.cids, self.buckets, codes)
        )["sha256"]

    @property
    def nlist(self) -> int:
        return len(self.cids)

    @property
    def dimension(self) -> int:
        return self.leaves.shape[1]

    @property
    def owners(self) -> np.ndarray:
        """The index in `root_ids` of each leaf's root."""
        return np.searchsorted(self.root_ids, self.buckets)

    @property
    def cid_offsets(self) -> np.ndarray:
        """The first cid of each root, followed by the exclusive end of the last root's range."""
        bounds = np.append(self.cids, self.cids[-1] + 1)
        return np.append(
            bounds[np.searchsorted(self.buckets, self.root_ids)], bounds[-1]
        )

    def assign(
        self, unit_vectors: np.ndarray, root_probes: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest leaf and the distance to it.

        If `root_probes` is set, only the leaves of that many nearest roots are searched, so the
        cost grows with the square root of the number of leaves.
        """
        if root_probes is None:
            return nearest_centre(unit_vectors, self.leaves)
        root_indices, leaf_counts = np.unique(self.owners, return_counts=True)
        leaves_by_root = Centres(self.leaves, leaf_counts)
        nearest_roots, _ = rank_centres(
            unit_vectors, self.roots[root_indices], root_probes
        )
        leaf_indices, distances = map(
            np.array,
            zip(*(leaves_by_root.assign(unit_vectors, r) for r in nearest_roots.T)),
        )
        best = np.lexsort((leaf_indices, distances), axis=0)[0], np.arange(
            len(unit_vectors)
        )
        return leaf_indices[best], distances[best]


def collect_roots(roots_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect ``root_id, centroid`` rows as ascending ids and normalized centroids."""
    selected_df = roots_df.select("root_id", "centroid")
    table = collect_bounded(selected_df, MAX_LEAVES, "the root table").sort_by(
        "root_id"
    )
    return np.asarray(table["root_id"], np.int64), normalize_rows(
        to_matrix(table["centroid"])
    )
