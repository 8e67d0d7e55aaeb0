"""Shared inputs for the built-in jobs: the model, codebook, vectors and index."""

from pyspark.sql import DataFrame, SparkSession

from nearlake.models.codebook import Codebook
from nearlake.models.encoder import Encoder
from nearlake.plans.dataset import Dataset, build_dataset
from nearlake.plans.indexing import index_with_codebook
from nearlake.runtime import scratch_path, repartition_if_small
from nearlake.sources.corpus import get_dump_provenance
from nearlake.sources.index import Index, open_index
from nearlake.sources.model_files import encoder_from_table
from nearlake.sources.tables import read_table, table_path

# Number of leaf clusters in the stored codebook that the service probes per query.
SERVICE_NPROBE = 32


def load_service_encoder(spark: SparkSession, data_dir: str) -> Encoder:
    return encoder_from_table(read_table(spark, data_dir, "model_tokens"))


def load_service_codebook(
    spark: SparkSession, data_dir: str, with_roots: bool = False
) -> Codebook:
    root_centroids = (
        read_table(spark, data_dir, "root_centroids") if with_roots else None
    )
    return Codebook.from_tables(
        read_table(spark, data_dir, "leaf_centroids"), root_centroids
    )


def read_keyed_vectors(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a vector table's key and ``embedding`` columns, for jobs that ignore editions."""
    return read_table(spark, data_dir, table_name).drop("edition")


def load_vectors_for_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_vectors`` for a multi-pass job, repartitioning the table if it is small."""
    return repartition_if_small(read_keyed_vectors(spark, data_dir, "doc_vectors"))


def build_service_index(spark: SparkSession, data_dir: str) -> Index:
    """Index ``doc_vectors`` with the stored codebook and reopen the index from its manifest."""
    vectors = load_vectors_for_indexing(spark, data_dir)
    codebook = load_service_codebook(spark, data_dir)
    written_index = index_with_codebook(vectors, codebook, scratch_path(spark, "index"))
    return open_index(spark, written_index.manifest_path, codebook)


def publish_articles(spark: SparkSession, data_dir: str, output_dir: str) -> Dataset:
    """Build and publish a dataset from the full ``articles`` table."""
    return build_dataset(
        repartition_if_small(read_table(spark, data_dir, "articles")),
        load_service_encoder(spark, data_dir),
        work=scratch_path(spark, "work"),
        output=output_dir,
        origin=get_dump_provenance(table_path(data_dir, "articles")),
    )
