"""Exact distances for given query-document pairs, without copying vectors for every pair.

Each pair is assigned to a grid cell, and each vector is shuffled once to every cell that needs it.
Documents in the same ``_cluster`` share cells, so a query whose pairs span few clusters is
replicated to few cells.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, collect_list, struct, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from nearlake.functions.batches import (
    apply_arrow_udf,
    list_parent_indices,
    slices,
    to_matrix,
)
from nearlake.functions.geometry import round_distances, row_dots, normalize_rows
from nearlake.models.codebook import MAX_LEAVES
from nearlake.models.grid import Grid, JoinLimits
from nearlake.operators.joins import lookup_join
from nearlake.operators.neighbors import by_cell
from nearlake.runtime import collect_bounded, materialize

# Both sides are at full precision: about 25 MB each at 384 dimensions.
PAIR_LIMITS = JoinLimits(cell_queries=16_384, cell_candidates=16_384)

_PAIRS_PER_SLICE = 256


def _plan_grid(
    pairs: DataFrame, query_key: list[str], key: list[str], limits: JoinLimits
) -> Grid:
    """Plan a grid from the approximate query and document counts per cluster."""
    approx_counts = (
        approx_count_distinct(xxhash64(*columns)) for columns in (query_key, key)
    )
    sizes = (
        pairs.groupBy("_cluster")
        .agg(*approx_counts)
        .toDF("cluster", "queries", "documents")
    )
    sizes = collect_bounded(sizes, MAX_LEAVES, "the list of clusters")
    clusters, query_counts, doc_counts = sizes.to_pydict().values()
    queries_per_cluster = dict(zip(clusters, query_counts))
    docs_per_cluster = dict(zip(clusters, doc_counts))
    # Scoring a pair is cheaper than copying a vector, so cells are only split to fit in memory.
    return Grid.plan(
        queries_per_cluster, docs_per_cluster, sum(query_counts), 1, limits
    )


def pair_distances(
    pairs: DataFrame,
    queries: DataFrame,
    documents: DataFrame,
    query_key: Sequence[str],
    key: Sequence[str],
    limits: JoinLimits = PAIR_LIMITS,
) -> DataFrame:
    """Replace ``_cluster`` in the materialized `pairs` with each pair's cosine ``distance``.

    `queries` and `documents` each have their key columns and a ``_vector``. Pairs missing either
    vector are dropped.
    """
    query_key, key = list(query_key), list(key)
    grid = _plan_grid(pairs, query_key, key, limits)
    pair_cols = pairs.drop("_cluster", *query_key).columns
    fields = pairs.select(*query_key, *pair_cols).schema
    schema = StructType([*fields, StructField("distance", DoubleType())])

    def assign_pair_cells(*columns: pa.Array) -> pa.Array:
        return pa.array(grid.pair_cells(*(values.to_numpy() for values in columns)))

    def score_cell(cell_queries: pa.Table, cell_docs: pa.Table) -> pa.Table:
        if not (cell_queries.num_rows and cell_docs.num_rows):
            return pa.table({})
        pair_lists = cell_queries["_pairs"].combine_chunks()
        cell_pairs = pa.Table.from_struct_array(pair_lists.flatten())
        doc_indices = cell_docs.select(key).append_column(
            "_place", [np.arange(cell_docs.num_rows)]
        )
        matched = cell_pairs.append_column(
            "_row", [list_parent_indices(pair_lists)]
        ).join(doc_indices, key, join_type="inner", use_threads=False)
        query_vectors = to_matrix(cell_queries["_vector"])
        doc_vectors = to_matrix(cell_docs["_vector"])
        cosines = [
            row_dots(
                normalize_rows(query_vectors[batch["_row"]]),
                normalize_rows(doc_vectors[batch["_place"]]),
            )
            for batch in slices(matched.to_batches(), _PAIRS_PER_SLICE)
        ]
        labels = (
            cell_queries.select(query_key).take(matched["_row"]).columns
            + matched.select(pair_cols).columns
        )
        return pa.table(
            [*labels, round_distances(1 - np.concatenate([[], *cosines]))], schema.names
        )

    salts = xxhash64(*query_key), xxhash64(*key)
    cell = apply_arrow_udf(assign_pair_cells, "int", "_cluster", *salts)
    routed_pairs = materialize(pairs.withColumn("_cell", cell).drop("_cluster"))
    query_routes = routed_pairs.groupBy(*query_key, "_cell").agg(
        collect_list(struct(*pair_cols))
    )
    routed_queries = query_routes.toDF(*query_key, "_cell", "_pairs").join(
        queries, query_key
    )
    doc_routes = materialize(routed_pairs.select(*key, "_cell").distinct())
    routed_docs = lookup_join(doc_routes, documents, key)
    return (
        by_cell(routed_queries, grid)
        .cogroup(by_cell(routed_docs, grid))
        .applyInArrow(score_cell, schema)
    )
