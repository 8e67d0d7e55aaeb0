"""Cluster assignment, posting encoding and probe selection using a broadcast codebook.

None of these operations triggers a shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline

from nearlake.errors import require_positive
from nearlake.functions.batches import (
    SLICE_ROWS,
    ColumnLike,
    apply_arrow_udf,
    to_lists,
    to_matrix,
    to_struct,
)
from nearlake.functions.expressions import pushdown_barrier
from nearlake.functions.geometry import (
    rank_centres,
    round_distances,
    rows_per_tile,
    normalize_rows,
)
from nearlake.functions.lvq import CODE_SCHEMA, quantize
from nearlake.functions.vectors import is_usable
from nearlake.models.centres import GROUPED_SLICE_ROWS
from nearlake.models.codebook import Codebook
from nearlake.runtime import broadcast_model

POSTING_SCHEMA = f"cid bigint, cid_bucket bigint, {CODE_SCHEMA}"

_LEAF_SCHEMA = "cid bigint, cid_bucket bigint, distance double"


def nearest_leaf(codebook: Codebook, vector: ColumnLike) -> Column:
    """Return the nearest leaf's ``cid``, ``cid_bucket`` and ``distance`` (lowest cid on ties)."""
    codebook_bc = broadcast_model(codebook)

    def find_leaf(vectors: pa.Array) -> pa.Array:
        model = codebook_bc.value
        leaf_indices, distances = model.assign(normalize_rows(to_matrix(vectors)))
        return to_struct(
            cid=model.cids[leaf_indices],
            cid_bucket=model.buckets[leaf_indices],
            distance=distances,
        )

    return apply_arrow_udf(find_leaf, _LEAF_SCHEMA, vector)


def leaf_rank(codebook: Codebook, vector: ColumnLike, cid: ColumnLike) -> Column:
    """Return the 1-based rank of leaf `cid` among all leaves, ordered by distance to `vector`."""
    codebook_bc = broadcast_model(codebook)

    def find_rank(vectors: pa.Array, cids: pa.Array) -> pa.Array:
        model = codebook_bc.value
        distances = round_distances(
            1 - normalize_rows(to_matrix(vectors)) @ model.leaves.T
        )
        leaf_indices = np.searchsorted(model.cids, cids.to_numpy())[:, None]
        cid_distance = np.take_along_axis(distances, leaf_indices, axis=1)
        ranks_before = (distances < cid_distance) | (distances == cid_distance) & (
            np.arange(model.nlist) < leaf_indices
        )
        return pa.array(ranks_before.sum(axis=1, dtype=np.int32) + 1)

    return apply_arrow_udf(
        find_rank, "int", vector, cid, slice_rows=rows_per_tile(codebook.nlist)
    )


def posting(
    codebook: Codebook, vector: ColumnLike, root_probes: int | None = None
) -> Column:
    """Return a struct of a vector's leaf and 8-bit code. See `Codebook.assign` for `root_probes`."""
    codebook_bc = broadcast_model(codebook)

    def encode_posting(vectors: pa.Array) -> pa.Array:
        model = codebook_bc.value
        unit_vectors = normalize_rows(to_matrix(vectors))
        leaf_indices, _ = model.assign(unit_vectors, root_probes)
        return to_struct(
            cid=model.cids[leaf_indices],
            cid_bucket=model.buckets[leaf_indices],
            **quantize(unit_vectors),
        )

    slice_rows = SLICE_ROWS if root_probes is None else GROUPED_SLICE_ROWS
    return apply_arrow_udf(
        encode_posting, POSTING_SCHEMA, vector, slice_rows=slice_rows
    )


def assign_clusters(
    vectors_df: DataFrame, codebook: Codebook, column: str = "embedding"
) -> DataFrame:
    """Replace each valid vector with its ``cid``, ``cid_bucket`` and ``distance``.

    Rows with invalid vectors are dropped.
    """
    return (
        vectors_df.filter(is_usable(column, codebook.dimension))
        .select("*", pushdown_barrier(_leaf=nearest_leaf(codebook, column)))
        .select("*", "_leaf.*")
        .drop(column, "_leaf")
    )


def encode_postings(
    vectors_df: DataFrame,
    codebook: Codebook,
    key_columns: Sequence[str] = ("doc_id",),
    column: str = "embedding",
    root_probes: int | None = None,
) -> DataFrame:
    """Encode each vector as a posting. The vectors must already be validated."""
    encoded_df = vectors_df.select(
        *key_columns, pushdown_barrier(_posting=posting(codebook, column, root_probes))
    )
    return encoded_df.select(*key_columns, "_posting.*")


def probes(
    codebook: Codebook, vector: ColumnLike, nprobe: int, root_probes: int | None = None
) -> Column:
    """Return a vector's `nprobe` nearest leaves as structs with a 1-based ``probe_rank``.

    If `root_probes` is set, only the leaves of that many nearest roots are eligible, which limits
    the buckets a query scans. ``flat_rank`` is always the leaf's rank among all leaves.
    """
    require_positive(
        nprobe=nprobe, root_probes=1 if root_probes is None else root_probes
    )
    codebook_bc = broadcast_model(codebook)

    def choose_probes(vectors: pa.Array) -> pa.Array:
        model = codebook_bc.value
        unit_vectors = normalize_rows(to_matrix(vectors))
        order, distances = rank_centres(
            unit_vectors, model.leaves, None if root_probes else nprobe
        )
        probe_mask = np.ones(order.shape, bool)
        if root_probes:
            root_mask = np.zeros((len(unit_vectors), len(model.roots)), bool)
            np.put_along_axis(
                root_mask,
                rank_centres(unit_vectors, model.roots, root_probes)[0],
                True,
                axis=1,
            )
            probe_mask = np.take_along_axis(root_mask, model.owners[order], axis=1)
            probe_mask &= probe_mask.cumsum(axis=1) <= nprobe
        leaves = to_struct(
            cid=model.cids[order[probe_mask]],
            cid_bucket=model.buckets[order[probe_mask]],
            distance=distances[probe_mask],
            probe_rank=probe_mask.cumsum(axis=1, dtype=np.int32)[probe_mask],
            flat_rank=np.nonzero(probe_mask)[1].astype(np.int32) + 1,
        )
        return to_lists(leaves, probe_mask.sum(axis=1))

    schema = f"array<struct<{_LEAF_SCHEMA}, probe_rank int, flat_rank int>>"
    return apply_arrow_udf(
        choose_probes, schema, vector, slice_rows=rows_per_tile(codebook.nlist)
    )


def select_probes(
    queries_df: DataFrame,
    codebook: Codebook,
    nprobe: int,
    *,
    root_probes: int | None = None,
    column: str = "embedding",
) -> DataFrame:
    """Explode the `probes` of each valid query into one row per probed leaf."""
    valid_df = queries_df.filter(is_usable(column, codebook.dimension))
    return valid_df.select(
        "*", inline(probes(codebook, column, nprobe, root_probes))
    ).drop(column)
