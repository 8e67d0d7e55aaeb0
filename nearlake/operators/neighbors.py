"""The k-nearest-neighbour join underlying all search types.

Each query lists the clusters to probe, and each candidate belongs to one cluster. Pairs are scored
as matrix products inside tasks and never materialized as rows: each task emits only the top k
candidates per query, and a windowed limit merges the partial results.

*Queries* have a packed ``_vector`` and a list of distinct ``_clusters``. *Candidates* have a
``_cluster`` and either a ``_vector`` or the 8-bit ``lo``, ``scale`` and ``code``. All other columns
of both sides pass through to the hits.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    explode,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from nearlake.errors import InvalidOptionError, require_positive
from nearlake.functions.batches import apply_arrow_udf, map_batches
from nearlake.functions.scoring import QueryBatch, top_k_hits, passthrough_columns
from nearlake.models.grid import Grid, JoinLimits
from nearlake.operators.joins import lookup_join
from nearlake.operators.ordering import top_k
from nearlake.runtime import materialize, broadcast_model

# Returns the candidates in the given clusters. Any extra rows from other clusters are ignored.
ClusterReader = Callable[[np.ndarray], DataFrame]

_ROUTES_TYPE = "array<struct<_cell int, _clusters array<bigint>>>"


def nearest_neighbors(
    queries: DataFrame,
    read_clusters: ClusterReader,
    key: Sequence[str],
    k: int,
    limits: JoinLimits = JoinLimits(),
) -> DataFrame:
    """Return the `k` nearest candidates in each query's clusters, with ``distance`` and ``rank``.

    Ties are broken by ascending candidate `key`. The size of `queries` is checked first. Small
    query sets are broadcast, and candidates are scored map-side; large ones are shuffled and
    cogrouped with their candidates. Both strategies return the same rows.
    """
    require_positive(k=k)
    if is_broadcastable(queries, limits):
        return broadcast_neighbors(
            queries.toArrow(), queries.schema, read_clusters, key, k
        )
    return _shuffled_neighbors(queries, read_clusters, key, k, limits)


def is_broadcastable(queries: DataFrame, limits: JoinLimits) -> bool:
    """Return whether `queries` is small enough to broadcast."""
    label_size = octet_length(
        to_json(struct(lit(0), *passthrough_columns(queries.columns)))
    )
    sizes = queries.select(label_size.alias("bytes")).limit(
        limits.broadcast_queries + 1
    )
    num_rows, label_bytes = sizes.agg(count("*"), F.sum("bytes")).first()
    return (
        num_rows <= limits.broadcast_queries
        and (label_bytes or 0) <= limits.broadcast_label_bytes
    )


def by_cell(frame: DataFrame, grid: Grid) -> GroupedData:
    """Group `frame` by ``_cell``, with one partition per cell."""
    return frame.repartitionById(grid.cells, "_cell").groupBy("_cell")


def broadcast_neighbors(
    queries: pa.Table,
    schema: StructType,
    read_clusters: ClusterReader,
    key: Sequence[str],
    k: int,
    cids: np.ndarray | None = None,
) -> DataFrame:
    """Compute `nearest_neighbors` by broadcasting a small query table; see `QueryBatch` for `cids`."""
    candidates = read_clusters(QueryBatch(queries, cids).wanted)
    broadcast_queries = broadcast_model(QueryBatch(queries, cids))

    def score_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hits in top_k_hits(broadcast_queries.value, batches, key, k):
            yield from hits.to_batches()

    scored = map_batches(
        candidates, score_candidates, hit_schema(schema, candidates.schema)
    )
    return top_k(scored, k, passthrough_columns(schema.names), ["distance", *key])


def _shuffled_neighbors(
    queries: DataFrame,
    read_clusters: ClusterReader,
    key: Sequence[str],
    k: int,
    limits: JoinLimits,
) -> DataFrame:
    """Run each distinct query once, on a grid that bounds the data size and work per cell."""
    content = concat("_vector", to_json("_clusters").cast("binary"))
    staged = materialize(queries.withColumn("_search", unhex(sha2(content, 256))))
    probes = staged.select("_search", "_clusters").distinct()
    query_counts = (
        probes.select(explode("_clusters").alias("_cluster"))
        .groupBy("_cluster")
        .count()
    )
    query_counts = dict(query_counts.collect())
    candidates = read_clusters(np.array(sorted(query_counts), np.int64))
    candidate_counts = dict(candidates.groupBy("_cluster").count().collect())
    parallelism = (
        Grid.CELLS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
    )
    grid = Grid.plan(
        query_counts, candidate_counts, staged.count(), parallelism, limits
    )
    broadcast_grid = broadcast_model(grid)

    def assign_query_cells(clusters: pa.Array, salts: pa.Array) -> pa.Array:
        return broadcast_grid.value.query_cells(clusters, salts.to_numpy())

    def assign_candidate_cells(clusters: pa.Array, salts: pa.Array) -> pa.Array:
        return broadcast_grid.value.candidate_cells(
            clusters.to_numpy(), salts.to_numpy()
        )

    def score_cell(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        return next(
            top_k_hits(QueryBatch(cell_queries), cell_candidates.to_batches(), key, k),
            pa.table({}),
        )

    distinct_queries = staged.select("_search", "_vector", "_clusters").distinct()
    routes = apply_arrow_udf(
        assign_query_cells, _ROUTES_TYPE, "_clusters", xxhash64("_search")
    )
    cells = apply_arrow_udf(
        assign_candidate_cells, "array<int>", "_cluster", xxhash64(*key)
    )
    scored = (
        by_cell(distinct_queries.select("_search", "_vector", inline(routes)), grid)
        .cogroup(by_cell(candidates.withColumn("_cell", explode(cells)), grid))
        .applyInArrow(
            score_cell, hit_schema(distinct_queries.schema, candidates.schema)
        )
    )
    hits = top_k(scored, k, ["_search"], ["distance", *key])
    return lookup_join(staged.drop("_vector", "_clusters"), hits, ["_search"]).drop(
        "_search"
    )


def hit_schema(query_schema: StructType, candidate_schema: StructType) -> StructType:
    fields = [
        side[name]
        for side in (query_schema, candidate_schema)
        for name in passthrough_columns(side.names)
    ]
    schema = StructType([*fields, StructField("distance", DoubleType())]).toNullable()
    if len({*schema.names, "rank"}) <= len(schema):
        raise InvalidOptionError(
            f"the columns of a hit need distinct names: {[*schema.names, 'rank']}"
        )
    return schema
