"""Jobs that build, describe and refresh indexes and complete datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, inline

from nearlake.operators import index_audit
from nearlake.operators.changes import DELETE, INSERT, apply_changes
from nearlake.operators.embedding import embed_documents
from nearlake.plans import editions, indexing, repair
from nearlake.plans.vectors import write_change_set
from nearlake.queries.inputs import (
    read_keyed_vectors,
    publish_articles,
    load_service_codebook,
    load_service_encoder,
    build_service_index,
    load_vectors_for_indexing,
)
from nearlake.runtime import scratch_path, repartition_if_small
from nearlake.sources.index import open_index
from nearlake.sources.postings import parent_folder_name
from nearlake.sources.tables import read_table

_LISTED_FILES_SCHEMA = (
    "postings struct<files array<struct<`cid-bucket` bigint, size bigint>>>"
)


def write_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write postings using the stored codebook and return each with its partition directory."""
    postings = build_service_index(spark, data_dir).postings(with_file=True)
    return postings.withColumn("folder", parent_folder_name("file")).drop("file")


def postings_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an index and report cluster, posting, file and byte counts per bucket."""
    index = build_service_index(spark, data_dir)
    bucket_stats = (
        index.postings()
        .groupBy("cid_bucket")
        .agg(
            F.min("cid").alias("min_cid"),
            F.max("cid").alias("max_cid"),
            count_distinct("cid").alias("clusters"),
            count("*").alias("postings"),
        )
    )
    file_stats = (
        spark.read.json(index.manifest_path, _LISTED_FILES_SCHEMA, multiLine=True)
        .select(inline("postings.files"))
        .groupBy(col("cid-bucket").alias("cid_bucket"))
        .agg(count("*").alias("files"), F.sum("size").alias("bytes"))
    )
    return bucket_stats.join(file_stats, "cid_bucket")


def create_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an index of the default size on the document vectors and return its postings."""
    load_vectors_for_indexing(spark, data_dir).createOrReplaceTempView(
        "exported_vectors"
    )
    index_dir = scratch_path(spark, "index")
    return indexing.create_index(
        "exported_vectors", index_dir, column="embedding", key=["doc_id"], spark=spark
    ).postings()


def retrain_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster the service index using only its quantized codes and return the new postings."""
    original_index = build_service_index(spark, data_dir)
    return indexing.retrain_index(
        original_index, scratch_path(spark, "index")
    ).postings()


def audit_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a written index against its manifest and each posting against its source vector."""
    index = open_index(spark, build_service_index(spark, data_dir).manifest_path)
    return index_audit.audit_index(
        index, read_keyed_vectors(spark, data_dir, "doc_vectors")
    )


def repair_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a corrupt index and return each posting with the stored posting it reuses, if any."""
    index_tables = (
        read_table(spark, data_dir, f"stored_{name}")
        for name in ("postings", "files", "leaves")
    )
    vectors = load_vectors_for_indexing(spark, data_dir)
    repaired = repair.repair_index(*index_tables, vectors, scratch_path(spark, "index"))
    return repaired.index.postings().join(repaired.kept, "doc_id", "left")


def index_per_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate index per edition and return the postings with each index's ``nlist``."""
    vectors = repartition_if_small(read_table(spark, data_dir, "doc_vectors"))
    indexes = editions.index_per_edition(vectors, scratch_path(spark, "editions"))
    postings = indexes.stored_postings().join(indexes.catalog(), "edition")
    return postings.select("edition", "doc_id", "nlist", "cid", "lo", "scale", "code")


def refresh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the live documents, then publish an incremental refresh from the article changes.

    Return the refreshed postings, each with a carried-over flag and its previous cluster ID.
    """
    encoder = load_service_encoder(spark, data_dir)
    codebook = load_service_codebook(spark, data_dir)
    documents = read_table(spark, data_dir, "live_documents")
    original_index = indexing.index_with_codebook(
        embed_documents(documents, encoder, packed=True),
        codebook,
        scratch_path(spark, "index"),
        model=encoder.manifest,
    )

    changes = read_table(spark, data_dir, "article_changes")
    affected_documents = apply_changes(documents, changes, touched_only=True)
    change_set = write_change_set(
        affected_documents, encoder, scratch_path(spark, "change-set")
    )
    op_counts = dict(change_set.groupBy("operation").count().collect())
    expected_rows = (
        documents.count() + op_counts.get(INSERT, 0) - op_counts.get(DELETE, 0)
    )
    index_dir = scratch_path(spark, "index")
    refreshed_index = indexing.refresh_index(
        original_index, change_set, index_dir, expected_rows=expected_rows
    )
    return (
        refreshed_index.postings()
        .join(
            original_index.postings().selectExpr("doc_id", "cid AS previous_cid"),
            "doc_id",
            "left",
        )
        .join(change_set.select("doc_id", "operation"), "doc_id", "left")
        .withColumn("carried", col("operation").isNull())
        .select("doc_id", "cid", "cid_bucket", "lo", "scale", "carried", "previous_cid")
    )


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full dump as a searchable dataset and return each document with its posting."""
    dataset = publish_articles(spark, data_dir, scratch_path(spark, "dataset"))
    return dataset.documents.join(dataset.index.postings().drop("code"), "doc_id")
