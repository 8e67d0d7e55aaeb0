"""Nearest-neighbour join against stored postings. See `operators.neighbors` for the general join.

Queries have a packed ``_vector`` and a ``_clusters`` bitmap of the index leaves to probe. Both
sides are already on storage, so no vectors are shuffled: each grid cell receives the row locations
of a bounded batch of queries and its posting file paths, and reads them one row group at a time.
"""

import math
from collections.abc import Iterator, Sequence
from typing import Protocol
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, floor, sha2, struct, unhex
from pyspark.sql.pandas.types import to_arrow_schema

from nearlake import storage
from nearlake.functions.batches import (
    apply_arrow_udf,
    map_batches,
    lengths_to_offsets,
    group_indices_by_value,
    slices,
    to_lists,
    to_matrix,
)
from nearlake.functions.bitmaps import bitmaps_to_mask
from nearlake.functions.geometry import rows_per_tile
from nearlake.functions.lvq import CODE_COLUMNS
from nearlake.functions.scoring import QueryBatch, top_k_hits
from nearlake.models.grid import Grid, JoinLimits
from nearlake.models.probing import LeafMap
from nearlake.operators.joins import lookup_join
from nearlake.operators.neighbors import (
    is_broadcastable,
    broadcast_neighbors,
    by_cell,
    hit_schema,
)
from nearlake.operators.ordering import top_k
from nearlake.runtime import materialize
from nearlake.sources.postings import LeafFile, read_posting_batches

_QUERY_GROUP_ROWS = 256
_RUNS_PER_CELL = 32

# Small row groups minimize the unrelated rows a cell reads when loading its queries.
QUERY_WRITE_OPTIONS = {"parquet.block.row.count.limit": str(_QUERY_GROUP_ROWS)}

_FILE_SPLIT_SCHEMA = (
    "path string, first bigint, last bigint, shift bigint, _cell array<int>"
)


class Searchable(Protocol):
    """Interface for a single index, or multiple indexes searched together."""

    @property
    def key(self) -> Sequence[str]:
        """The document key columns of a posting, in tie-breaking order."""

    @property
    def leaf_map(self) -> LeafMap:
        """The leaves available for probing."""

    @property
    def leaf_files(self) -> Sequence[LeafFile]:
        """The posting files for the leaves in `leaf_map`."""

    def postings(self, cids: np.ndarray | None = None) -> DataFrame:
        """Return postings for `cids` (default: all), with ``_scope`` if there are multiple scopes."""


def nearest_postings(
    index: Searchable, queries: DataFrame, k: int, limits: JoinLimits = JoinLimits()
) -> DataFrame:
    """Return the `k` nearest postings in each query's probed leaves.

    The result includes ``_cid``, ``distance`` and ``rank``. Tasks read the files of `queries`
    directly, so it must be a file-backed table, ideally written with `QUERY_WRITE_OPTIONS`.
    """
    key = list(index.key)
    cids = index.leaf_map.cids
    dimension = index.leaf_map.centres.shape[1]
    # A bitmap of 64 leaves takes the same space as one cid in a list.
    limits = limits.for_queries_of(dimension, len(cids) // 64)

    def read_candidates(probed_cids: np.ndarray) -> DataFrame:
        cid = col("cid")
        columns = *key, cid.alias("_cid"), cid.alias("_cluster"), *CODE_COLUMNS
        return index.postings(probed_cids).select(*columns)

    if is_broadcastable(queries, limits):
        return broadcast_neighbors(
            queries.toArrow(), queries.schema, read_candidates, key, k, cids
        )

    posting_counts = dict(zip(cids.tolist(), index.leaf_map.postings.tolist()))
    query_counts = _count_queries_per_leaf(queries, cids)
    num_queries = queries.count()
    cores = queries.sparkSession.sparkContext.defaultParallelism
    grid = Grid.plan(
        query_counts,
        posting_counts,
        num_queries,
        Grid.CELLS_PER_CORE * cores,
        limits,
        stored=True,
    )
    routed = materialize(_route_queries(queries, grid, cids, limits))
    schema = hit_schema(
        routed.select("_search").schema, read_candidates(cids[:0]).schema
    )
    arrow_schema = to_arrow_schema(schema)

    def score_cell(locations: pa.Table, cell_splits: pa.Table) -> pa.Table:
        if not (locations.num_rows and cell_splits.num_rows):
            return pa.table({})
        batch = QueryBatch(_read_queries(locations, dimension), cids)
        hits = next(
            top_k_hits(batch, _read_parts(cell_splits, batch.wanted, key), key, k), None
        )
        return pa.table({}) if hits is None else hits.cast(arrow_schema)

    distinct_queries = routed.groupBy("_search").agg(F.min("_route").alias("_route"))
    routes = distinct_queries.select("_search", "_route.*").withColumn(
        "_cell", explode("_cell")
    )
    splits = queries.sparkSession.createDataFrame(
        _plan_file_splits(index.leaf_files, grid), _FILE_SPLIT_SCHEMA
    )
    scored = (
        by_cell(routes, grid)
        .cogroup(by_cell(splits.withColumn("_cell", explode("_cell")), grid))
        .applyInArrow(score_cell, schema)
    )
    hits = top_k(scored, k, ["_search"], ["distance", *key])
    return lookup_join(routed.drop("_route"), hits, ["_search"]).drop("_search")


def _route_queries(
    queries: DataFrame, grid: Grid, cids: np.ndarray, limits: JoinLimits
) -> DataFrame:
    """Replace each query's vector and leaf bitmap with their hash, ``_search``, and a ``_route``.

    The route holds the query's file ``path`` and ``row`` index, and every ``_cell`` that needs it.
    Runs of consecutive rows are assigned to grid lanes round-robin, so the lanes are balanced and
    share no row groups.
    """
    metadata = queries.metadataColumn("_metadata")
    path = metadata["file_path"]
    row = metadata["row_index"]
    run_length = min(_QUERY_GROUP_ROWS, math.ceil(limits.cell_queries / _RUNS_PER_CELL))
    cells = _query_cells(grid, cids, F.hash(path) + floor(row / run_length))
    route = struct(path.alias("path"), row.alias("row"), cells.alias("_cell"))
    digest = unhex(sha2(concat("_vector", "_clusters"), 256))
    return queries.withColumns({"_search": digest, "_route": route}).drop(
        "_vector", "_clusters"
    )


def _read_queries(locations: pa.Table, dimension: int) -> pa.Table:
    """Load ``_search``, ``_vector`` and ``_clusters`` for a cell's queries; see `_route_queries`."""
    locations = locations.sort_by([("path", "ascending"), ("row", "ascending")])
    paths = locations["path"].combine_chunks().dictionary_encode()
    row_indices = locations["row"].to_numpy()
    vectors = np.empty((len(row_indices), dimension), np.float32)
    bitmaps = []
    offset = 0
    for path_index, indices in group_indices_by_value(paths.indices.to_numpy()):
        for batch in _read_query_rows(
            unquote(paths.dictionary[path_index].as_py()), row_indices[indices]
        ):
            vectors[offset : offset + batch.num_rows] = to_matrix(batch["_vector"])
            bitmaps += batch["_clusters"].chunks
            offset += batch.num_rows
    columns = {"_vector": to_lists(vectors), "_clusters": pa.chunked_array(bitmaps)}
    return pa.table({"_search": locations["_search"], **columns})


def _read_query_rows(path: str, row_indices: np.ndarray) -> Iterator[pa.Table]:
    """Yield one file's queries at the ascending `row_indices`, skipping unneeded row groups."""
    filesystem, location = storage.resolve_filesystem(path)
    with pq.ParquetFile(location, filesystem=filesystem) as file:
        footer = file.metadata
        offsets = lengths_to_offsets(
            [footer.row_group(i).num_rows for i in range(file.num_row_groups)]
        )
        for row_group, indices in group_indices_by_value(
            offsets.searchsorted(row_indices, "right") - 1
        ):
            table = file.read_row_group(
                row_group, ["_vector", "_clusters"], use_threads=False
            )
            yield table.take(row_indices[indices] - offsets[row_group])


def _count_queries_per_leaf(queries: DataFrame, cids: np.ndarray) -> dict[int, int]:
    """Return the number of queries for each probed leaf."""

    def count_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(cids), np.int64)
        for batch in slices(batches, rows_per_tile(len(cids))):
            counts += bitmaps_to_mask(batch["_clusters"], cids).sum(
                axis=0, dtype=np.int32
            )
        yield pa.record_batch({"cid": cids[counts > 0], "asks": counts[counts > 0]})

    partial_counts = map_batches(
        queries.select("_clusters"), count_probes, "cid bigint, asks bigint"
    )
    return dict(partial_counts.groupBy("cid").sum("asks").collect())


def _query_cells(grid: Grid, cids: np.ndarray, salt: Column) -> Column:
    """Return each query's target cells: those in its lane of every block where it probes a leaf."""
    block_starts = cids.searchsorted(grid.first_clusters).clip(max=len(cids) - 1)

    def assign_query_cells(bitmaps: pa.Array, salts: pa.Array) -> pa.Array:
        is_probed = np.logical_or.reduceat(
            bitmaps_to_mask(bitmaps, cids), block_starts, axis=1
        )
        blocks = to_lists(
            grid.first_clusters[np.nonzero(is_probed)[1]], is_probed.sum(axis=1)
        )
        routes = grid.query_cells(blocks, salts.to_numpy())
        return pa.ListArray.from_arrays(routes.offsets, routes.values.field("_cell"))

    args = "_clusters", salt
    return apply_arrow_udf(
        assign_query_cells, "array<int>", *args, slice_rows=rows_per_tile(len(cids))
    )


def _plan_file_splits(files: Sequence[LeafFile], grid: Grid) -> pa.Table:
    """Split the files at grid block boundaries and list the cells that read each split."""
    splits, bounds = [], grid.first_clusters
    for file in sorted(files, key=lambda file: (file.first, file.last)):
        split_points = bounds[(bounds > file.first) & (bounds <= file.last)].tolist()
        ranges = zip(
            [file.first, *split_points], [*(cid - 1 for cid in split_points), file.last]
        )
        splits += [file._replace(first=first, last=last) for first, last in ranges]
    columns = {
        name: [getattr(split, name) for split in splits] for name in LeafFile._fields
    }
    cells = grid.candidate_cells(
        np.array(columns["first"], np.int64), np.arange(len(splits))
    )
    return pa.table(columns | {"_cell": cells})


def _read_parts(
    splits: pa.Table, probed_cids: np.ndarray, key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the candidates for `probed_cids` from a cell's splits; see `_plan_file_splits`."""
    for split in splits.to_pylist():
        split_cids = probed_cids[
            (probed_cids >= split["first"]) & (probed_cids <= split["last"])
        ]
        for batch in read_posting_batches(split["path"], split_cids - split["shift"]):
            cids = batch["cid"].to_numpy() + split["shift"]
            columns = {name: batch[name] for name in (*key, *CODE_COLUMNS)}
            yield pa.record_batch(columns | {"_cid": cids, "_cluster": cids})
