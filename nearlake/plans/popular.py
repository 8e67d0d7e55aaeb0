"""Compute exact results for the most frequent searches and compare them across releases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count_if,
    explode,
    isnull,
    lit,
    size,
    when,
)

from nearlake.functions.encoding import embedding
from nearlake.functions.text import render_input
from nearlake.models.encoder import Encoder
from nearlake.operators.changes import DELETE, INSERT, apply_changes
from nearlake.operators.embedding import embed_documents
from nearlake.operators.neighbors import nearest_neighbors
from nearlake.operators.search import DEFAULT_K, exact_search
from nearlake.runtime import materialize

# Which releases contain a document version: both, only the old one, or only the new one.
_BOTH, _OLD, _NEW = 0, 1, 2


def answer_searches(
    searches: DataFrame, documents: DataFrame, encoder: Encoder, k: int = DEFAULT_K
) -> DataFrame:
    """Return the exact `k` nearest documents, with title and URL, per `popular_searches` row."""
    queries = searches.select(
        "search_id",
        "requests",
        embedding(encoder, "query_text", packed=True).alias("embedding"),
    )
    vectors = embed_documents(
        documents, encoder, keep=["doc_id", "title", "url"], packed=True
    )
    return exact_search(materialize(queries), vectors, k, dimension=encoder.dimension)


def diff_search_results(
    searches: DataFrame,
    documents: DataFrame,
    changes: DataFrame,
    encoder: Encoder,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Compare the exact hits of each `popular_searches` row before and after merging `changes`.

    Both releases are searched in one pass, so unchanged documents are embedded only once.
    """
    applied_df = apply_changes(documents, changes, touched_only=True).dropna(
        subset=["operation"]
    )
    changed_df = materialize(applied_df.select("doc_id", "title", "text", "operation"))
    old_df = documents.select("doc_id", "title", "text").join(
        changed_df.select("doc_id", "operation"), "doc_id", "left"
    )
    old_df = old_df.withColumn(
        "_cluster", when(isnull("operation"), _BOTH).otherwise(_OLD)
    )
    new_df = changed_df.filter(col("operation") != DELETE).withColumn(
        "_cluster", lit(_NEW)
    )
    versions = old_df.unionByName(new_df).select(
        "doc_id",
        "operation",
        "_cluster",
        embedding(encoder, render_input(), packed=True).alias("_vector"),
    )

    queries = searches.withColumn("release", explode(lit([_OLD, _NEW]))).select(
        "search_id",
        "requests",
        "release",
        array(lit(_BOTH), "release").alias("_clusters"),
        embedding(encoder, "query_text", packed=True).alias("_vector"),
    )
    hits = nearest_neighbors(materialize(queries), lambda _: versions, ["doc_id"], k)

    def get_hit_id(release: int, top_only: bool = False) -> Column:
        is_match = (col("release") == release) & (col("rank") <= (1 if top_only else k))
        return when(is_match, col("doc_id"))

    overlap = array_intersect(
        collect_list(get_hit_id(_OLD)), collect_list(get_hit_id(_NEW))
    )
    return hits.groupBy("search_id", "requests").agg(
        size(overlap).alias("shared_hits"),
        F.max(get_hit_id(_OLD, top_only=True)).alias("old_top_doc_id"),
        F.max(get_hit_id(_NEW, top_only=True)).alias("new_top_doc_id"),
        count_if(col("operation") == DELETE).cast("int").alias("deleted_hits"),
        count_if(col("operation") == INSERT).cast("int").alias("inserted_hits"),
    )
