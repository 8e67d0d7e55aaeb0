"""Jobs that build, update and validate the document table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearlake.operators import checks, search
from nearlake.operators import documents as cleaning
from nearlake.plans import manifests
from nearlake.plans import documents as building
from nearlake.queries.inputs import load_service_encoder
from nearlake.runtime import scratch_path, repartition_if_small
from nearlake.sources.corpus import get_dump_provenance
from nearlake.sources.tables import read_table, table_path

_STANDARD_ROWS = 100_000

_SOURCE_MANIFEST_SCHEMA = (
    "`format-version` int, rows bigint, `row-group-rows` int, key struct<name string, type string>,"
    "columns array<string>, embedding struct<dimension int, `max-length` int>,"
    "objects array<struct<size bigint>>"
)


def lead_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's normalized title and lead, with fallback and truncation flags."""
    leads = cleaning.extract_lead_paragraphs(read_table(spark, data_dir, "articles"))
    return leads.select("source_order", "title", "lead_text", "fallback", "was_cut")


def audit_article_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected articles per edition, broken down by rejection reason."""
    return cleaning.audit_ingestion(read_table(spark, data_dir, "articles"))


def build_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the document table for the full dump, with consecutive IDs in source order."""
    articles = repartition_if_small(read_table(spark, data_dir, "articles"))
    return building.build_documents(
        articles, scratch_path(spark, "documents")
    ).documents


def build_first_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of the first 100,000 documents, capped at half the dump's article count."""
    articles = read_table(spark, data_dir, "articles")
    row_limit = max(1, min(_STANDARD_ROWS, articles.count() // 2))
    return building.preview_documents(
        articles, scratch_path(spark, "documents"), row_limit
    ).documents


def merge_article_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each page's latest change into a new version of the live documents, preserving IDs."""
    return building.merge_article_changes(
        read_table(spark, data_dir, "live_documents"),
        read_table(spark, data_dir, "article_changes"),
        scratch_path(spark, "merged"),
    ).documents


def lookup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the document opened after each search request."""
    requests = read_table(spark, data_dir, "search_requests")
    clicks = requests.select(
        "request_id", col("opened_doc_id").alias("doc_id")
    ).dropna()
    documents = read_table(spark, data_dir, "live_documents")
    opened_documents = search.lookup_documents(clicks.distinct(), documents)
    return opened_documents.select("request_id", *cleaning.DOCUMENT_COLUMNS)


def reconcile_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IDs with no document, no vector or an invalid vector, plus both tables' row counts."""
    documents = read_table(spark, data_dir, "live_documents").select(
        "doc_id", "page_id"
    )
    mismatches = checks.reconcile_stages(
        documents, read_table(spark, data_dir, "doc_vectors")
    )
    return mismatches.select(
        "doc_id", "problem", "page_id", "edition", "document_rows", "vector_rows"
    )


def describe_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live documents and their source manifest, and return a manifest summary."""
    manifest_path = manifests.describe_source(
        read_table(spark, data_dir, "live_documents"),
        scratch_path(spark, "source"),
        get_dump_provenance(table_path(data_dir, "live_documents")),
        load_service_encoder(spark, data_dir),
    )
    return spark.read.json(
        manifest_path, _SOURCE_MANIFEST_SCHEMA, multiLine=True
    ).selectExpr(
        "`format-version` AS format_version",
        "rows AS row_count",
        "`row-group-rows` AS row_group_rows",
        "key.name AS key_name",
        "key.type AS key_type",
        "columns AS column_names",
        "embedding.dimension",
        "embedding.`max-length` AS max_length",
        "bigint(size(objects)) AS files",
        "aggregate(objects.size, 0L, (total, size) -> total + size) AS bytes",
    )
