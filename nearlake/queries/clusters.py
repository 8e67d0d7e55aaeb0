"""Jobs that train, write, inspect and repair codebooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearlake.operators import assignment, clustering, health, hierarchy, splitting
from nearlake.operators.joins import lookup_join
from nearlake.queries.inputs import (
    read_keyed_vectors,
    load_service_codebook,
    load_vectors_for_indexing,
)
from nearlake.runtime import scratch_path
from nearlake.sources import codebook_tables
from nearlake.sources.tables import read_table

_ROOT_COUNT = 32


def train_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train up to 32 centroids and return them with each cluster's size and compactness."""
    vectors = load_vectors_for_indexing(spark, data_dir)
    return clustering.train_centroids(vectors, _ROOT_COUNT, allow_fewer=True)


def refine_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored roots and their shift after ten k-means iterations on current vectors."""
    vectors = load_vectors_for_indexing(spark, data_dir)
    return clustering.refine_centroids(
        vectors, read_table(spark, data_dir, "root_centroids")
    )


def allocate_leaf_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a leaf count and id range to each stored root based on its vector count."""
    vectors = read_keyed_vectors(spark, data_dir, "doc_vectors")
    return hierarchy.allocate_leaf_quotas(
        vectors, read_table(spark, data_dir, "root_centroids")
    )


def build_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a codebook of the standard size and return its leaves with their roots."""
    return hierarchy.build_hierarchy(load_vectors_for_indexing(spark, data_dir))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's nearest stored leaf, that leaf's bucket, and the distance."""
    vectors = read_keyed_vectors(spark, data_dir, "doc_vectors")
    return assignment.assign_clusters(vectors, load_service_codebook(spark, data_dir))


def write_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the codebook with 8-bit leaves and return each leaf with its root's ``cid`` range."""
    roots, leaves = codebook_tables.write_centroids(
        read_table(spark, data_dir, "root_centroids"),
        read_table(spark, data_dir, "leaf_centroids"),
        scratch_path(spark, "codebook"),
    )
    joined_df = leaves.join(roots, col("cid_bucket") == col("root_id"))
    return joined_df.select(
        "cid", "cid_bucket", "cid_begin", "cid_end", "lo", "scale", "code"
    )


def cluster_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored leaf's load, compactness and drift, with its exemplar document's title."""
    vectors = read_keyed_vectors(spark, data_dir, "doc_vectors")
    report = health.cluster_health(vectors, load_service_codebook(spark, data_dir))
    titles = read_table(spark, data_dir, "live_documents").selectExpr(
        "doc_id AS exemplar_doc_id", "title AS exemplar_title"
    )
    enriched_df = lookup_join(report, titles, ["exemplar_doc_id"], "left")
    return enriched_df.select(*report.columns, "exemplar_title")


def distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vector-to-leaf distance quantiles per edition; high values indicate a poor fit."""
    vectors = read_table(spark, data_dir, "doc_vectors")
    return health.distance_quantiles(
        vectors, load_service_codebook(spark, data_dir), ["edition"]
    )


def split_hot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split oversized leaves, write the expanded codebook, and return each vector's subcluster."""
    vectors = load_vectors_for_indexing(spark, data_dir)
    split_result = splitting.split_hot_clusters(
        vectors, load_service_codebook(spark, data_dir)
    )
    leaves, roots = split_result.codebook.to_tables(spark)
    codebook_tables.write_centroids(roots, leaves, scratch_path(spark, "codebook"))
    return split_result.pieces.drop("new_cid")
