"""End-to-end search pipelines, from a table of texts or vectors to ranked documents.

A search reads only the clusters that it probes. By default, the probe count is chosen adaptively
per query; a fixed probing configuration needs fewer passes. Tuning one for a target recall scans
all codes once, so tune at index build time and reuse the result for every search of that index.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nearlake.functions.text import is_blank
from nearlake.models.encoder import Encoder
from nearlake.models.probing import Probing
from nearlake.operators.embedding import embed_documents, embed_queries
from nearlake.operators.hierarchy import balanced_nlist
from nearlake.operators.ordering import top_k
from nearlake.operators.search import (
    DEFAULT_K,
    DEFAULT_RECALL,
    calibrate,
    lookup_documents,
    sample_queries,
    search_index,
)
from nearlake.plans.indexing import create_index
from nearlake.runtime import materialize
from nearlake.sources.index import Index
from nearlake.sources.keyed_files import KeyedFiles


def index_documents(documents: DataFrame, encoder: Encoder, folder: str) -> Index:
    """Embed and index a document table without keeping its full-precision vectors."""
    return create_index(
        embed_documents(documents, encoder, packed=True),
        folder,
        nlist=balanced_nlist,
        dimension=encoder.dimension,
        model=encoder.manifest,
        allow_empty=True,
    )


def tune_for_vectors(
    index: Index,
    queries: DataFrame,
    k: int = DEFAULT_K,
    target_recall: float = DEFAULT_RECALL,
    *,
    query_key: Sequence[str] = ("query_id",),
    column: str = "embedding",
) -> Probing:
    """Return the cheapest probing configuration that reaches `target_recall` on sampled queries."""
    return calibrate(
        index, sample_queries(queries, query_key), k, target_recall, column=column
    )


def tune_for_texts(
    index: Index,
    encoder: Encoder,
    requests: DataFrame,
    k: int = DEFAULT_K,
    target_recall: float = DEFAULT_RECALL,
    *,
    query_key: Sequence[str] = ("request_id",),
    text: str = "query_text",
) -> Probing:
    """Run `tune_for_vectors` on text queries, embedding only the sampled rows."""
    queries = _embed_requests(requests, encoder, index, query_key, text)
    return tune_for_vectors(index, queries, k, target_recall, query_key=query_key)


def _embed_requests(
    requests: DataFrame,
    encoder: Encoder,
    index: Index,
    query_key: Sequence[str],
    text: str,
) -> DataFrame:
    non_blank_df = requests.select(*query_key, text).filter(~is_blank(text))
    return embed_queries(non_blank_df, encoder, index.model, text=text, packed=True)


def vector_search(
    index: Index,
    queries: DataFrame,
    probing: Probing | int | None = None,
    k: int = DEFAULT_K,
    *,
    query_key: Sequence[str] = ("query_id",),
    column: str = "embedding",
    strict: bool = False,
) -> DataFrame:
    """Return the `k` nearest keys for each query vector, with ``distance`` and ``rank``."""
    queries = queries.select(*query_key, column)
    return search_index(index, queries, probing, k, column=column, strict=strict).drop(
        "probes"
    )


def semantic_search(
    index: Index,
    documents: DataFrame | KeyedFiles,
    encoder: Encoder,
    requests: DataFrame,
    probing: Probing | int | None = None,
    k: int = DEFAULT_K,
    *,
    query_key: Sequence[str] = ("request_id",),
    text: str = "query_text",
) -> DataFrame:
    """Return the top `k` documents for each request's text, skipping blank requests.

    `encoder` must match the model recorded in the index.
    """
    # Materialize first so that no task needs both a model worker and a codebook worker at once.
    queries = materialize(_embed_requests(requests, encoder, index, query_key, text))
    hits = materialize(vector_search(index, queries, probing, k, query_key=query_key))
    lookup_df = (
        documents.holding(hits) if isinstance(documents, KeyedFiles) else documents
    )
    return lookup_documents(hits, lookup_df, index.key)


def related_documents(
    index: Index,
    vectors: DataFrame,
    k: int = DEFAULT_K,
    probing: Probing | int | None = None,
    *,
    column: str = "embedding",
) -> DataFrame:
    """Return each vector's `k` nearest neighbors as ``neighbor_id``, excluding self-matches.

    The index must have a single key column.
    """
    (key,) = index.key
    queries = vectors.select(col(key).alias("_own"), column)
    hits = vector_search(
        index, queries, probing, k + 1, query_key=["_own"], column=column
    )
    neighbors = hits.filter(col(key) != col("_own")).select(
        col("_own").alias(key), col(key).alias("neighbor_id"), "distance"
    )
    return top_k(neighbors, k, [key], ["distance", "neighbor_id"])
