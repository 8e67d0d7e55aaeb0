"""Evaluate an index's search cost and recall.

The only tables broadcast here have one row per leaf, so the codebook's size limit also bounds them.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    floor,
    get,
    lag,
    lit,
    size,
    try_divide,
    unix_seconds,
    when,
)

from nearlake.functions.encoding import embedding
from nearlake.functions.expressions import constant_array, pushdown_barrier
from nearlake.functions.lvq import CODE_COLUMNS, lvq8_error
from nearlake.functions.text import render_input
from nearlake.functions.vectors import DIMENSION, cosine_distance, is_usable, pack
from nearlake.models.codebook import Codebook
from nearlake.models.encoder import Encoder
from nearlake.operators.assignment import leaf_rank, nearest_leaf, select_probes
from nearlake.operators.neighbors import nearest_neighbors
from nearlake.operators.ordering import top_k
from nearlake.operators.requests import deduplicate_text_requests
from nearlake.operators.search import DEFAULT_K


def _aggregate_by_probe_rank(
    probes: DataFrame, true_pairs: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Count the queries, ground-truth ``pairs`` and scanned ``postings`` at each ``probe_rank``."""
    pairs = true_pairs.join(assignments.select("doc_id", "cid"), "doc_id")
    pair_counts = pairs.groupBy("query_id", "cid").agg(count("*").alias("pairs"))
    cluster_sizes = assignments.groupBy("cid").agg(count("*").alias("postings"))
    return (
        probes.join(broadcast(cluster_sizes), "cid", "left")
        .join(pair_counts, ["query_id", "cid"], "left")
        .fillna(0, ["pairs", "postings"])
        .groupBy("probe_rank")
        .agg(
            count("*").alias("queries"),
            F.sum("pairs").alias("pairs"),
            F.sum("postings").alias("postings"),
        )
    )


def tune_nprobe(
    queries: DataFrame,
    true_pairs: DataFrame,
    assignments: DataFrame,
    codebook: Codebook,
    target_percents: Sequence[int],
) -> DataFrame:
    """Find the smallest ``nprobe`` whose leaves cover each target percentage of `true_pairs`.

    `true_pairs` has ``query_id, doc_id`` and `assignments` has ``doc_id, cid``. The result also
    includes the fraction of pairs ``reached`` and the mean fraction of postings scanned.
    """
    probes = select_probes(
        queries.select("query_id", "embedding"), codebook, codebook.nlist
    )
    total_window = Window.partitionBy("target_percent")
    running_window = total_window.orderBy("probe_rank")
    running_pairs = F.sum("pairs").over(running_window)
    total_pairs = F.sum("pairs").over(total_window)
    curve = (
        _aggregate_by_probe_rank(probes, true_pairs, assignments)
        .withColumn("target_percent", explode(constant_array(target_percents, "int")))
        .select(
            "target_percent",
            col("probe_rank").alias("nprobe"),
            try_divide(running_pairs, total_pairs).alias("reached"),
            try_divide(
                F.sum("postings").over(running_window),
                F.sum("postings").over(total_window),
            ).alias("scanned_share"),
            (100 * running_pairs >= col("target_percent") * total_pairs).alias(
                "_enough"
            ),
        )
    )
    return top_k(curve.filter("_enough"), 1, ["target_percent"], ["nprobe"]).drop(
        "_enough", "rank"
    )


def recall_by_nprobe(
    queries: DataFrame,
    true_pairs: DataFrame,
    postings: DataFrame,
    codebook: Codebook,
    nprobes: Sequence[int],
    k: int = DEFAULT_K,
) -> DataFrame:
    """Report reachable and retrieved `true_pairs`, recall and scan cost for each of `nprobes`.

    All values share one scan. Each query is searched separately per *ring*, the leaves that one
    nprobe value adds to the previous one. A value's hits are the top `k` across the rings up to it.
    """
    nprobe_values = constant_array(sorted(nprobes), "int")
    queries = queries.select("query_id", "embedding")
    probes = select_probes(queries, codebook, codebook.nlist)
    ring = get(F.filter(nprobe_values, lambda nprobe: nprobe >= col("probe_rank")), 0)
    ring_queries = (
        probes.filter(col("probe_rank") <= max(nprobes))
        .groupBy("query_id", ring.alias("ring"))
        .agg(collect_list("cid").alias("_clusters"))
        .join(queries, "query_id")
        .select("query_id", "ring", "_clusters", pack("embedding").alias("_vector"))
    )
    candidates = postings.select("doc_id", col("cid").alias("_cluster"), *CODE_COLUMNS)
    ring_hits = (
        nearest_neighbors(ring_queries, lambda _: candidates, ["doc_id"], k)
        .withColumn("nprobe", explode(nprobe_values))
        .filter(col("ring") <= col("nprobe"))
    )
    true_positive_counts = (
        top_k(ring_hits, k, ["query_id", "nprobe"], ["distance", "doc_id"])
        .join(true_pairs, ["query_id", "doc_id"], "left_semi")
        .groupBy("nprobe")
        .agg(count("*").alias("found"))
    )

    is_probed = (col("probe_rank") <= col("nprobe")).cast("int")
    return (
        _aggregate_by_probe_rank(probes, true_pairs, postings)
        .withColumn("nprobe", explode(nprobe_values))
        .groupBy("nprobe")
        .agg(
            F.sum("pairs").alias("true_pairs"),
            F.sum(is_probed * col("pairs")).alias("reachable"),
            (F.sum(is_probed * col("postings")) / F.max("queries")).alias(
                "mean_candidates"
            ),
        )
        .join(true_positive_counts, "nprobe", "left")
        .fillna(0, ["found"])
        .withColumn("recall", try_divide("found", "true_pairs"))
        .select(
            "nprobe", "true_pairs", "reachable", "found", "recall", "mean_candidates"
        )
    )


def search_read_cost(
    probes: DataFrame, assignments: DataFrame, dimension: int
) -> DataFrame:
    """Compute storage read cost per ``query_id`` in `probes`, given each vector's leaf and bucket.

    Leaves stored contiguously in a bucket count as a single range in ``read_ranges``.
    """
    leaf_layout = (
        assignments.groupBy("cid", "cid_bucket")
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_before", lag("cid").over(Window.partitionBy("cid_bucket").orderBy("cid"))
        )
    )
    is_read = col("_rows").isNotNull()
    num_clusters = count("_rows").cast("int")
    adjacent_cids = array_intersect(collect_list("cid"), collect_list("_before"))
    num_postings = coalesce(F.sum("_rows"), lit(0))
    return (
        probes.join(broadcast(leaf_layout), ["cid", "cid_bucket"], "left")
        .groupBy("query_id")
        .agg(
            num_clusters.alias("clusters"),
            size(collect_set(when(is_read, col("cid_bucket")))).alias("buckets"),
            (num_clusters - size(adjacent_cids)).alias("read_ranges"),
            num_postings.alias("postings"),
            (num_postings * dimension).alias("code_bytes"),
            coalesce(F.max("_rows"), lit(0)).alias("largest_cluster"),
        )
    )


def lvq8_error_report(
    vectors: DataFrame,
    by: Sequence[str],
    column: str = "embedding",
    dimension: int = DIMENSION,
) -> DataFrame:
    """Report the 8-bit quantization error of the normalized vectors per group."""
    return (
        vectors.filter(is_usable(column, dimension))
        .select(*by, lvq8_error(column).alias("error"))
        .groupBy(*by)
        .agg(
            count("*").alias("vectors"),
            avg("error.mean_squared").alias("mean_squared_error"),
            F.max("error.max_abs").alias("max_abs_error"),
            count_if(col("error.scale") == 0).alias("constant_vectors"),
        )
    )


def opened_document_ranks(hits: DataFrame, requests: DataFrame) -> DataFrame:
    """Report, per UTC day, how often and at what rank the opened document appeared in `hits`.

    Recall only measures agreement between the index and the model; this measures user relevance.
    """
    epoch_day = floor(unix_seconds("requested_at") / timedelta(days=1).total_seconds())
    opened_documents = deduplicate_text_requests(
        requests, "requested_at", "opened_doc_id"
    ).select(
        "request_id",
        date_from_unix_date(epoch_day).alias("day"),
        expr("opened_doc_id AS doc_id"),
    )
    return (
        opened_documents.dropna()
        .join(
            hits.select("request_id", "doc_id", "rank"),
            ["request_id", "doc_id"],
            "left",
        )
        .groupBy("day")
        .agg(
            count("*").alias("requests"),
            count("rank").alias("shown"),
            count_if(col("rank") == 1).alias("shown_first"),
            avg(coalesce(1 / col("rank"), lit(0.0))).alias("mean_reciprocal_rank"),
        )
    )


def title_reachability(
    documents: DataFrame, encoder: Encoder, codebook: Codebook, nprobe: int
) -> DataFrame:
    """Check whether searching for each document's title would probe that document's cluster."""
    vectors = pushdown_barrier(
        document=embedding(encoder, render_input(), packed=True),
        query=embedding(encoder, "title", packed=True),
    )
    return (
        documents.select("doc_id", vectors)
        .select(
            "doc_id",
            "query",
            nearest_leaf(codebook, "document")["cid"].alias("cid"),
            cosine_distance("document", "query").alias("title_distance"),
        )
        .withColumn("probe_rank", leaf_rank(codebook, "query", "cid"))
        .withColumn("reachable", col("probe_rank") <= nprobe)
        .select("doc_id", "cid", "probe_rank", "reachable", "title_distance")
    )
