"""Batch search jobs for text and vector queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nearlake.functions.encoding import embedding
from nearlake.functions.vectors import DIMENSION
from nearlake.models.probing import Probing
from nearlake.operators import assignment, search
from nearlake.operators.checks import filter_rejected_rows, filter_valid_rows
from nearlake.operators.documents import clean_articles, filter_documents
from nearlake.operators.embedding import embed_documents
from nearlake.operators.hierarchy import balanced_nlist
from nearlake.operators.requests import popular_searches, deduplicate_text_requests
from nearlake.plans import editions, popular, searching
from nearlake.plans.dataset import open_dataset
from nearlake.plans.indexing import create_index
from nearlake.queries.inputs import (
    SERVICE_NPROBE,
    read_keyed_vectors,
    publish_articles,
    load_service_codebook,
    load_service_encoder,
    build_service_index,
    load_vectors_for_indexing,
)
from nearlake.queries.vectors import lvq8_encode
from nearlake.runtime import materialize, scratch_path, repartition_if_small
from nearlake.sources.index import Index, open_index
from nearlake.sources.tables import (
    ROW_GROUP_ROWS,
    read_table,
    write_lookup_table,
    write_table,
)

_HIT_COLUMNS = ("query_id", "rank", "doc_id", "distance")


def _build_and_open_index(vectors: DataFrame, **options) -> Index:
    """Train and write an index, then reopen it from its manifest."""
    index_dir = scratch_path(vectors.sparkSession, "index")
    written_index = create_index(
        vectors, index_dir, nlist=balanced_nlist, allow_empty=True, **options
    )
    return open_index(vectors.sparkSession, written_index.manifest_path)


def exact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evaluation query's exact top 10 documents, the ground truth for any index."""
    queries = read_table(spark, data_dir, "eval_queries")
    hits = search.exact_search(
        queries, read_keyed_vectors(spark, data_dir, "doc_vectors")
    )
    return hits.select(*_HIT_COLUMNS)


def lvq_full_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all 8-bit codes for each evaluation query's top 10, isolating quantization loss."""
    queries = read_table(spark, data_dir, "eval_queries")
    return search.scan_codes(queries, lvq8_encode(spark, data_dir)).select(
        *_HIT_COLUMNS
    )


def select_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the stored leaf clusters to probe for each query vector, nearest first."""
    queries = read_keyed_vectors(spark, data_dir, "query_vectors")
    probes = assignment.select_probes(
        queries, load_service_codebook(spark, data_dir), SERVICE_NPROBE
    )
    return probes.select("query_id", "probe_rank", "cid", "cid_bucket", "distance")


def route_through_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select probes within each query's 4 nearest roots, flagging overlap with flat probing."""
    queries = read_keyed_vectors(spark, data_dir, "query_vectors")
    codebook = load_service_codebook(spark, data_dir, with_roots=True)
    probes = assignment.select_probes(queries, codebook, SERVICE_NPROBE, root_probes=4)
    in_flat_probes = (col("flat_rank") <= SERVICE_NPROBE).alias("in_flat_probes")
    return probes.select(
        "query_id", "probe_rank", "cid", "cid_bucket", "distance", in_flat_probes
    )


def scan_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the postings in each evaluation query's 2 nearest leaf clusters."""
    index = build_service_index(spark, data_dir)
    queries = read_table(spark, data_dir, "eval_queries")
    probes = assignment.select_probes(queries, index.codebook, nprobe=2)
    postings = search.scan_postings(index, probes)
    return postings.select(
        "doc_id", "cid", "cid_bucket", "lo", "scale", "code", "queries"
    )


def probe_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query vector's top 10 postings from its 32 nearest leaf clusters.

    Invalid queries are written to a separate table with the rejection reason.
    """
    queries = read_keyed_vectors(spark, data_dir, "query_vectors")
    rejected_queries = filter_rejected_rows(queries, "embedding", DIMENSION)
    write_table(rejected_queries, scratch_path(spark, "rejected-queries"))
    hits = search.search_index(
        build_service_index(spark, data_dir), queries, SERVICE_NPROBE
    )
    return hits.select(*_HIT_COLUMNS)


def rerank_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch 40 candidates per query by 8-bit code, rerank by exact distance and keep the top 10."""
    queries = read_keyed_vectors(spark, data_dir, "query_vectors")
    index = build_service_index(spark, data_dir)
    candidates = search.search_index(
        index, queries, SERVICE_NPROBE, k=40, with_cid=True
    )
    hits = search.rerank(
        candidates, queries, read_keyed_vectors(spark, data_dir, "doc_vectors")
    )
    return hits.select(*_HIT_COLUMNS, "coded_rank")


def widening_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top 10 hits, doubling ``nprobe`` until it covers at least 50 postings."""
    queries = read_keyed_vectors(spark, data_dir, "query_vectors")
    adaptive_probing = Probing(nprobe=1, min_postings=50)
    hits = search.search_index(
        build_service_index(spark, data_dir), queries, adaptive_probing
    )
    return hits.select(*_HIT_COLUMNS, "probes")


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an index, search it for each query vector and write the hits with titles and URLs."""
    index = _build_and_open_index(load_vectors_for_indexing(spark, data_dir))
    doc_metadata = read_table(spark, data_dir, "live_documents").select(
        "doc_id", "title", "url"
    )
    queries = read_keyed_vectors(spark, data_dir, "query_vectors")
    hits = materialize(searching.vector_search(index, queries))
    enriched_hits = search.lookup_documents(hits, doc_metadata, how="left")
    return write_table(
        enriched_hits.select(*_HIT_COLUMNS, "title", "url"), scratch_path(spark, "hits")
    )


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the live documents and return the top 10 hits for each text query."""
    encoder = load_service_encoder(spark, data_dir)
    documents = read_table(spark, data_dir, "live_documents")
    written_index = searching.index_documents(
        repartition_if_small(documents), encoder, scratch_path(spark, "index")
    )
    index = open_index(spark, written_index.manifest_path)

    requests = deduplicate_text_requests(read_table(spark, data_dir, "search_requests"))
    hits = searching.semantic_search(index, documents, encoder, requests)
    return hits.select(
        "request_id", "rank", "doc_id", "distance", "title", "text", "url"
    )


def search_published_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dump, then run every text query using only the published dataset."""
    output_dir = scratch_path(spark, "dataset")
    publish_articles(spark, data_dir, output_dir)
    requests = deduplicate_text_requests(read_table(spark, data_dir, "search_requests"))
    hits = open_dataset(spark, output_dir).search(requests)
    return hits.select(
        "request_id", "rank", "doc_id", "distance", "page_id", "title", "text", "url"
    )


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table from each document ID to its 10 nearest neighbors, excluding itself."""
    vectors = read_keyed_vectors(spark, data_dir, "doc_vectors")
    related = searching.related_documents(
        _build_and_open_index(repartition_if_small(vectors)), vectors
    )
    neighbors = related.select("doc_id", "rank", "neighbor_id", "distance")
    path = scratch_path(spark, "related")
    row_group_rows = ROW_GROUP_ROWS * search.DEFAULT_K
    return write_lookup_table(
        neighbors, path, ["doc_id", "rank"], row_group_rows=row_group_rows
    )


def search_edition_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one index per edition and search each query's edition, or all if none is specified."""
    vectors = repartition_if_small(read_table(spark, data_dir, "doc_vectors"))
    indexes = editions.index_per_edition(vectors, scratch_path(spark, "editions"))
    hits = editions.search_edition_indexes(
        indexes, read_table(spark, data_dir, "query_vectors")
    )
    return hits.select(*_HIT_COLUMNS, "edition")


def index_any_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index 64-dimensional vectors with a custom key and find each one's 5 nearest neighbors."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = _build_and_open_index(
        vectors, key=["vec_id"], column="embedding", dimension=64
    )
    dimension = index.settings["dimension"]
    queries = filter_valid_rows(vectors, "embedding", dimension).toDF(
        "query_id", "embedding"
    )
    return searching.vector_search(index, queries, k=5, strict=True).select(
        col("query_id").alias("vec_id"),
        "rank",
        col("vec_id").alias("hit_id"),
        "distance",
        lit(dimension).alias("dimension"),
        lit(index.ntotal).cast("bigint").alias("ntotal"),
    )


def search_plain_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a generic text table without an index and return the top 5 documents per query."""
    encoder = load_service_encoder(spark, data_dir)
    corpus = repartition_if_small(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("source", "title")
    documents = filter_documents(clean_articles(corpus))
    vectors = embed_documents(documents, encoder, keep=["doc_id", "title"], packed=True)
    queries = (
        read_table(spark, data_dir, "benchmark")
        .fillna("")
        .select("item_id", embedding(encoder, "text", packed=True).alias("embedding"))
    )
    hits = search.exact_search(queries, vectors, k=5)
    return hits.select("item_id", "rank", "doc_id", "distance", "title")


def precompute_popular_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write exact hits for the 100 most frequent searches to a lookup table keyed by search ID."""
    encoder = load_service_encoder(spark, data_dir)
    searches = popular_searches(read_table(spark, data_dir, "search_requests"), encoder)
    documents = repartition_if_small(read_table(spark, data_dir, "live_documents"))
    hits = popular.answer_searches(searches, documents, encoder).select(
        "search_id", "rank", "requests", "doc_id", "distance", "title", "url"
    )
    return write_lookup_table(
        hits, scratch_path(spark, "popular"), ["search_id", "rank"]
    )


def search_shift_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hits for the 100 most frequent searches before and after the pending edits."""
    encoder = load_service_encoder(spark, data_dir)
    return popular.diff_search_results(
        popular_searches(read_table(spark, data_dir, "search_requests"), encoder),
        read_table(spark, data_dir, "live_documents"),
        read_table(spark, data_dir, "article_changes"),
        encoder,
    )
