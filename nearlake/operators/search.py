"""Batch nearest-neighbor search: exact, over all quantized codes, or through an index."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from nearlake.errors import InvalidOptionError, require_positive
from nearlake.functions.batches import (
    SLICE_ROWS,
    apply_arrow_udf,
    map_batches,
    group_indices_by_value,
    slices,
    to_matrix,
    to_packed,
)
from nearlake.functions.bitmaps import contains_any, to_bitmaps
from nearlake.functions.expressions import hash_fraction
from nearlake.functions.geometry import rows_per_tile, normalize_rows
from nearlake.functions.lvq import CODE_COLUMNS
from nearlake.functions.vectors import DIMENSION, pack
from nearlake.models.grid import JoinLimits
from nearlake.models.probing import LeafMap, Probing
from nearlake.operators.checks import is_packed, require_usable, filter_valid_rows
from nearlake.operators.index_join import (
    QUERY_WRITE_OPTIONS,
    Searchable,
    nearest_postings,
)
from nearlake.operators.joins import lookup_join, semi_join, anti_join
from nearlake.operators.neighbors import broadcast_neighbors, nearest_neighbors
from nearlake.operators.ordering import top_k
from nearlake.operators.pairs import PAIR_LIMITS, pair_distances
from nearlake.runtime import (
    collect_bounded,
    materialize,
    scratch_layout,
    broadcast_model,
)

DEFAULT_K = 10
DEFAULT_RECALL = 0.97
CALIBRATION_QUERIES = 512
NEAR_COPY_DISTANCE = 0.001

# With fewer probes or hits than these, the convergence check too often passes by chance.
_MIN_PROBES = 12
_CONVERGENCE_HITS = 10
_PROBE_GROWTH_FACTOR = 4


def _as_queries(queries: DataFrame, column: str, dimension: int) -> DataFrame:
    vector = col(column) if is_packed(queries, column) else pack(column)
    return filter_valid_rows(queries, column, dimension).withColumn("_vector", vector)


def _scope_of(queries: DataFrame) -> Column:
    return col("_scope") if "_scope" in queries.columns else lit(LeafMap.EVERYWHERE)


def _brute_force_search(
    queries: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    k: int,
    limits: JoinLimits,
) -> DataFrame:
    single_cluster = lit(0).cast("bigint")
    queries = queries.withColumn("_clusters", array(single_cluster))
    return nearest_neighbors(
        queries,
        lambda _: candidates.withColumn("_cluster", single_cluster),
        key,
        k,
        limits,
    )


def exact_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_K,
    *,
    key: Sequence[str] = ("doc_id",),
    column: str = "embedding",
    dimension: int = DIMENSION,
    limits: JoinLimits = JoinLimits(),
) -> DataFrame:
    """Return each query's `k` nearest vectors by cosine distance, using one brute-force scan.

    Hits contain the non-vector columns of both tables, ``distance`` and ``rank``. The cost is
    O(queries * vectors), so this suits a fixed query set; use `search_index` for large ones.
    """
    candidates = filter_valid_rows(vectors, column, dimension).withColumnRenamed(
        column, "_vector"
    )
    query_df = _as_queries(queries, column, dimension).drop(column)
    return _brute_force_search(
        query_df, candidates, key, k, limits.for_queries_of(dimension, 1)
    )


def scan_codes(
    queries: DataFrame,
    codes: DataFrame,
    k: int = DEFAULT_K,
    *,
    key: Sequence[str] = ("doc_id",),
    column: str = "embedding",
    dimension: int = DIMENSION,
    limits: JoinLimits = JoinLimits(),
) -> DataFrame:
    """Like `exact_search`, but rank ``lo``, ``scale`` and ``code`` rows by quantized distance."""
    query_df = _as_queries(queries, column, dimension).drop(column)
    return _brute_force_search(
        query_df, codes, key, k, limits.for_queries_of(dimension, 1)
    )


def scan_postings(index: Searchable, probes: DataFrame) -> DataFrame:
    """Return each posting of the probed leaves once, with its query count as ``queries``."""
    query_counts = probes.groupBy("cid").agg(count("*").alias("queries"))
    probed = collect_bounded(
        query_counts, len(index.leaf_map.cids), "the list of probed leaves"
    )
    counts_df = probes.sparkSession.createDataFrame(probed, query_counts.schema)
    return index.postings(probed["cid"].to_numpy()).join(broadcast(counts_df), "cid")


def _with_clusters(
    query_df: DataFrame, leaf_map: LeafMap, probing: Probing
) -> DataFrame:
    """Select the leaves to probe for each query, update ``probes`` and materialize the result.

    ``_clusters`` is a bitmap of the selected leaves that earlier passes did not scan. ``_outer`` is
    a bitmap of the farther half of all selected leaves. ``_vector`` is also packed here, because a
    separate step would start a second worker per task.
    """
    leaf_map_bc = broadcast_model(leaf_map)
    slice_rows = min(SLICE_ROWS, rows_per_tile(len(leaf_map.cids)))
    query_df = query_df.withColumn("_scope", _scope_of(query_df)).drop(
        "_clusters", "_outer"
    )
    binary_columns = dict.fromkeys(
        ["_vector", "_clusters", "_outer"], lit(None).cast("binary")
    )
    schema = query_df.withColumns(binary_columns).schema

    def select_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves = leaf_map_bc.value
        for batch in slices(batches, slice_rows):
            vectors = to_matrix(batch["_vector"]).astype(np.float32, copy=False)
            probed = leaves.probed(
                normalize_rows(vectors), batch["_scope"].to_numpy(), probing
            )
            unscanned = [
                ids[scanned:]
                for ids, scanned in zip(probed, batch["probes"].to_pylist())
            ]
            updated_columns = {
                "_vector": to_packed(vectors),
                "probes": pa.array([len(ids) for ids in probed], pa.int32()),
                "_clusters": to_bitmaps(unscanned, leaves.cids),
                "_outer": to_bitmaps(
                    [ids[probing.nprobe // 2 :] for ids in probed], leaves.cids
                ),
            }
            columns = dict(zip(batch.schema.names, batch.columns)) | updated_columns
            yield pa.record_batch(columns).select(schema.names)

    with scratch_layout(QUERY_WRITE_OPTIONS):
        return materialize(map_batches(query_df, select_clusters, schema))


def _probe(
    index: Searchable, query_df: DataFrame, k: int, limits: JoinLimits
) -> DataFrame:
    """Return hits for queries prepared by `_with_clusters`, with each hit's leaf as ``_cid``."""
    return nearest_postings(index, query_df.drop("_scope", "_outer"), k, limits)


def _find_unconverged_queries(
    query_df: DataFrame, hits: DataFrame, cids: np.ndarray, nprobe: int, fetch_k: int
) -> DataFrame:
    """Return each ``_query`` with unprobed leaves and a hit in the farther half of its probes.

    Queries whose hits are all about equidistant, as with near-duplicates, count as converged
    because further probing would not improve them.
    """

    def has_outer_hit(outer_bitmaps: pa.Array, hit_cids: pa.Array) -> pa.Array:
        return contains_any(outer_bitmaps, hit_cids, cids)

    hit_stats = hits.groupBy("_query").agg(
        collect_list("_cid").alias("_found"),
        (F.max("distance") - F.min("distance") > NEAR_COPY_DISTANCE).alias("_varied"),
    )
    tile_rows = rows_per_tile(len(cids))
    return (
        query_df.filter(col("probes") >= nprobe)
        .select("_query", "_outer")
        .join(hit_stats.filter(col("_varied") & (size("_found") == fetch_k)), "_query")
        .filter(
            apply_arrow_udf(
                has_outer_hit, "boolean", "_outer", "_found", slice_rows=tile_rows
            )
        )
        .select("_query")
    )


def _adaptive_search(
    index: Searchable, query_df: DataFrame, k: int, limits: JoinLimits
) -> DataFrame:
    """Probe sqrt(nlist) leaves, then quadruple the probe count per pass for unconverged queries.

    Convergence depends only on a query's own hits, so results are independent of other queries.
    Each later pass scans only the additional leaves and merges their hits with the previous ones.
    """
    nlist = len(index.leaf_map.cids)
    fetch_k = max(k, _CONVERGENCE_HITS)
    results = []
    nprobe = max(_MIN_PROBES, math.ceil(math.sqrt(nlist)))
    query_columns = query_df.drop("_vector", "_scope", "probes").columns
    join_key = struct(*query_columns, lit(0).alias("_filler"))

    query_df = _with_clusters(
        query_df, index.leaf_map, Probing(nprobe, math.inf, fetch_k)
    )
    hits = _probe(index, query_df, fetch_k, limits)
    while nprobe < nlist:
        hits = materialize(hits)
        keyed_queries = query_df.withColumn("_query", join_key)
        keyed_hits = hits.withColumn("_query", join_key)
        unconverged = materialize(
            _find_unconverged_queries(
                keyed_queries, keyed_hits, index.leaf_map.cids, nprobe, fetch_k
            )
        )
        if unconverged.isEmpty():
            break
        results.append(anti_join(keyed_hits, unconverged).drop("_query"))
        # Probing all leaves now is cheaper than an extra pass for the few that would remain.
        nprobe = (
            nlist
            if 2 * _PROBE_GROWTH_FACTOR * nprobe > nlist
            else _PROBE_GROWTH_FACTOR * nprobe
        )
        query_df = semi_join(keyed_queries, unconverged).drop("_query")
        query_df = _with_clusters(
            query_df, index.leaf_map, Probing(nprobe, math.inf, fetch_k)
        )
        probe_counts = query_df.select(join_key.alias("_query"), "probes").distinct()
        previous_hits = (
            keyed_hits.drop("probes").join(probe_counts, "_query").drop("_query")
        )
        merged = (
            _probe(index, query_df, fetch_k, limits)
            .unionByName(previous_hits)
            .drop("rank")
        )
        hits = top_k(
            merged, fetch_k, [*query_columns, "probes"], ["distance", *index.key]
        )
    return reduce(DataFrame.unionByName, results, hits).filter(col("rank") <= k)


def search_index(
    index: Searchable,
    queries: DataFrame,
    probing: Probing | int | None = None,
    k: int = DEFAULT_K,
    *,
    column: str = "embedding",
    strict: bool = False,
    with_cid: bool = False,
    limits: JoinLimits = JoinLimits(),
) -> DataFrame:
    """Return each query's `k` nearest postings in its probed leaves, by quantized distance.

    If `probing` is omitted, each query probes more leaves until its hits stop improving.

    Hits contain the non-vector query columns, which must uniquely identify a query, the number of
    ``probes``, the index key, ``distance`` and ``rank``. Only probed leaves are read. Invalid
    queries, such as those with the wrong dimension, return no rows, or raise if `strict` is set.
    `with_cid` adds the leaf of each hit as ``cid``.
    """
    require_positive(k=k)
    dimension = index.leaf_map.centres.shape[1]
    if strict:
        require_usable(queries, column, dimension)
    query_df = filter_valid_rows(queries, column, dimension).withColumn(
        "_vector", col(column)
    )
    query_df = query_df.drop(column).withColumn("probes", lit(0))
    if probing is None:
        hits = _adaptive_search(index, query_df, k, limits)
    else:
        probing = probing if isinstance(probing, Probing) else Probing(probing)
        hits = _probe(
            index, _with_clusters(query_df, index.leaf_map, probing), k, limits
        )
    return hits.withColumnRenamed("_cid", "cid") if with_cid else hits.drop("_cid")


def sample_queries(
    queries: DataFrame,
    key: Sequence[str],
    rows: int = CALIBRATION_QUERIES,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample about `rows` queries for `calibrate` by hashing their unique `key`."""
    return queries.filter(hash_fraction(seed, *key) < rows / max(queries.count(), 1))


def calibrate(
    index: Searchable,
    sample: DataFrame,
    k: int = DEFAULT_K,
    recall: float = DEFAULT_RECALL,
    *,
    column: str = "embedding",
) -> Probing:
    """Return the cheapest probing settings that reach the target `recall` on sample queries.

    Calibration is optional and intended for services that need a single pass of predictable cost.
    One scan of all codes finds the ground-truth hits, whose probe depths determine the settings.
    If all hits of a query are near-duplicates of it, any other near-duplicates are equally good,
    so that query does not need to scan all of them.
    """
    if not 0 < recall <= 1:
        raise InvalidOptionError(f"recall must lie in (0, 1], got {recall}")
    leaf_map = index.leaf_map
    scope = _scope_of(sample)
    all_scopes = sequence(lit(0), lit(len(leaf_map.scopes) - 2))
    query_scopes = when(scope >= 0, array(scope)).otherwise(all_scopes)
    query_df = _as_queries(sample, column, leaf_map.centres.shape[1]).select(
        "_vector",
        scope.alias("scope"),
        query_scopes.alias("_clusters"),
    )
    queries = collect_bounded(
        query_df, JoinLimits().broadcast_queries, "the calibration sample"
    )
    queries = queries.append_column("row", [np.arange(queries.num_rows)])
    postings = index.postings()
    cluster = greatest(_scope_of(postings), lit(0)).alias("_cluster")
    candidates = postings.select("cid", cluster, *CODE_COLUMNS)
    schema = StructType.fromDDL("scope int, row bigint")
    hits = broadcast_neighbors(
        queries, schema, lambda _: candidates, ["cid"], k
    ).toArrow()
    if hits.num_rows == 0:
        return Probing(len(leaf_map.cids), min_postings=k)

    points = normalize_rows(to_matrix(queries["_vector"]))
    scopes = queries["scope"].to_numpy()
    query_ids = hits["row"].to_numpy()
    depths, gaps = leaf_map.depths(points, scopes, query_ids, hits["cid"].to_numpy())
    only_near_duplicates = ~np.isin(
        query_ids, query_ids[hits["distance"].to_numpy() > NEAR_COPY_DISTANCE]
    )
    depths[only_near_duplicates] = depths[only_near_duplicates].clip(max=k)
    # Scoped and unscoped queries must reach the target recall independently.
    scope_groups = group_indices_by_value(
        hits["scope"].to_numpy() == LeafMap.EVERYWHERE
    )
    fits = [
        Probing.reaching(recall, depths[indices], gaps[indices])
        for _, indices in scope_groups
    ]
    return Probing(max(fit.nprobe for fit in fits), max(fit.margin for fit in fits), k)


def rerank(
    candidates: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_K,
    *,
    query_key: Sequence[str] = ("query_id",),
    key: Sequence[str] = ("doc_id",),
    column: str = "embedding",
    dimension: int = DIMENSION,
    limits: JoinLimits = PAIR_LIMITS,
) -> DataFrame:
    """Return each query's top `k` candidates by exact distance; ``coded_rank`` is the prior rank.

    Far fewer vectors are shuffled if `candidates` includes each hit's ``cid``; see `search_index`.
    """
    leaf = col("cid") if "cid" in candidates.drop(*query_key, *key).columns else lit(0)
    cluster = coalesce(leaf, lit(0)).cast("bigint").alias("_cluster")
    pairs = candidates.select(
        *query_key, *key, col("rank").alias("coded_rank"), cluster
    )
    query_vectors = _as_queries(queries, column, dimension).select(
        *query_key, "_vector"
    )
    doc_vectors = vectors.select(*key, col(column).alias("_vector"))
    scored = pair_distances(
        materialize(pairs), query_vectors, doc_vectors, query_key, key, limits
    )
    return top_k(scored, k, query_key, ["distance", *key])


def lookup_documents(
    hits: DataFrame,
    documents: DataFrame,
    key: Sequence[str] = ("doc_id",),
    how: str = "inner",
) -> DataFrame:
    """Join document columns onto `hits`. Call this last to keep text out of the search steps."""
    return lookup_join(hits, documents, key, how, sorted_by_key=True)
