"""Jobs that measure index recall and cost for parameter tuning."""

from pyspark.sql import DataFrame, SparkSession

from nearlake.functions.vectors import is_usable
from nearlake.operators import evaluation
from nearlake.operators.assignment import (
    assign_clusters,
    encode_postings,
    select_probes,
)
from nearlake.operators.search import exact_search
from nearlake.plans import tuning
from nearlake.queries.inputs import (
    SERVICE_NPROBE,
    read_keyed_vectors,
    load_service_codebook,
    load_service_encoder,
    load_vectors_for_indexing,
)
from nearlake.queries.searches import semantic_search
from nearlake.runtime import materialize, scratch_path, repartition_if_small
from nearlake.sources.tables import read_table

_NPROBES = tuple(2**exponent for exponent in range(11))
_RECALL_TARGETS = (50, 80, 90, 95, 99, 100)


def recall_by_nprobe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure evaluation query recall and scan cost as ``nprobe`` doubles from 1 to 1,024."""
    queries = read_table(spark, data_dir, "eval_queries")
    codebook = load_service_codebook(spark, data_dir)
    vectors = read_keyed_vectors(spark, data_dir, "doc_vectors").filter(
        is_usable("embedding")
    )
    ground_truth = materialize(exact_search(queries, vectors))
    postings = materialize(encode_postings(vectors, codebook))
    return evaluation.recall_by_nprobe(
        queries, ground_truth, postings, codebook, _NPROBES
    )


def tune_nprobe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum ``nprobe`` for each recall target and the fraction of the index scanned."""
    queries = read_table(spark, data_dir, "eval_queries")
    codebook = load_service_codebook(spark, data_dir)
    vectors = read_keyed_vectors(spark, data_dir, "doc_vectors")
    ground_truth = materialize(exact_search(queries, vectors))
    assignments = materialize(
        assign_clusters(vectors, codebook).select("doc_id", "cid")
    )
    return evaluation.tune_nprobe(
        queries, ground_truth, assignments, codebook, _RECALL_TARGETS
    )


def sweep_nlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare index cost and size at equal recall across several ``nlist`` values."""
    vectors = load_vectors_for_indexing(spark, data_dir)
    queries = read_table(spark, data_dir, "eval_queries")
    return tuning.sweep_nlist(vectors, queries, scratch_path(spark, "sweep"))


def search_read_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buckets, contiguous ranges and postings read for each query vector."""
    codebook = load_service_codebook(spark, data_dir)
    queries = read_keyed_vectors(spark, data_dir, "query_vectors")
    probes = select_probes(queries, codebook, SERVICE_NPROBE)
    assignments = assign_clusters(
        read_keyed_vectors(spark, data_dir, "doc_vectors"), codebook
    )
    return evaluation.search_read_cost(probes, assignments, codebook.dimension)


def opened_document_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, whether semantic search would have returned the documents users opened."""
    requests = read_table(spark, data_dir, "search_requests")
    return evaluation.opened_document_ranks(semantic_search(spark, data_dir), requests)


def title_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a search for each document's title would probe that document's cluster."""
    return evaluation.title_reachability(
        repartition_if_small(read_table(spark, data_dir, "live_documents")),
        load_service_encoder(spark, data_dir),
        load_service_codebook(spark, data_dir),
        SERVICE_NPROBE,
    )
