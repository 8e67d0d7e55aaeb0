"""Jobs that run the text encoder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nearlake import storage
from nearlake.functions.text import render_input
from nearlake.layout import MODEL_MANIFEST
from nearlake.operators import embedding
from nearlake.operators.changes import apply_changes
from nearlake.operators.documents import prepare_candidate_documents
from nearlake.operators.requests import deduplicate_text_requests
from nearlake.plans.manifests import record_model, read_parity_probes
from nearlake.plans.vectors import write_change_set, write_embeddings
from nearlake.queries.inputs import load_service_encoder
from nearlake.runtime import scratch_path, repartition_if_small
from nearlake.sources.tables import read_table


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's input token IDs, token count and truncation flag."""
    documents = repartition_if_small(read_table(spark, data_dir, "live_documents"))
    tokenized = embedding.tokenize(
        documents, load_service_encoder(spark, data_dir), render_input()
    )
    return tokenized.select("doc_id", "input_ids", "tokens", "truncated")


def pool_token_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pad each query, then pool its token states using the attention mask."""
    encoder = load_service_encoder(spark, data_dir)
    requests = deduplicate_text_requests(read_table(spark, data_dir, "search_requests"))
    padded = embedding.pad_tokens(
        embedding.tokenize(requests, encoder, "query_text"), encoder
    )
    return embedding.pool_token_states(padded, encoder).selectExpr(
        "request_id", "size(input_ids) AS positions", "tokens AS attended", "pooled"
    )


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every live document and write the embeddings table."""
    documents = repartition_if_small(read_table(spark, data_dir, "live_documents"))
    encoder = load_service_encoder(spark, data_dir)
    return write_embeddings(documents, encoder, scratch_path(spark, "embeddings"))


def embed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's token count and embedding, using the model pinned by the manifest."""
    encoder = load_service_encoder(spark, data_dir)
    model_dir = scratch_path(spark, "model")
    record_model(encoder, model_dir)
    manifest = storage.read_json(storage.join(model_dir, MODEL_MANIFEST))
    requests = deduplicate_text_requests(read_table(spark, data_dir, "search_requests"))
    embedded = embedding.embed_tokens(
        embedding.tokenize(requests, encoder, "query_text"), encoder, manifest
    )
    return embedded.select("request_id", "tokens", "embedding")


def token_budget_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncated and out-of-vocabulary tokens per edition."""
    candidates = prepare_candidate_documents(
        repartition_if_small(read_table(spark, data_dir, "articles"))
    )
    documents = candidates.dropna(subset=["page_id"])
    return embedding.token_coverage_report(
        documents, load_service_encoder(spark, data_dir)
    )


def check_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the model reproduces each probe vector recorded by another runtime."""
    probes = read_table(spark, data_dir, "parity_probes")
    return embedding.check_parity(probes, load_service_encoder(spark, data_dir))


def record_model_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model and manifest with benchmark texts as parity probes, and return the probes."""
    model_dir = scratch_path(spark, "model")
    probes = read_table(spark, data_dir, "benchmark").withColumnRenamed("item_id", "id")
    record_model(load_service_encoder(spark, data_dir), model_dir, probes)
    manifest = storage.read_json(storage.join(model_dir, MODEL_MANIFEST))
    return read_parity_probes(spark, model_dir).select(
        col("id").alias("item_id"),
        col("vector").alias("probe_vector"),
        lit(manifest["dimension"]).alias("dimension"),
        lit(manifest["max-length"]).alias("max_length"),
        lit(manifest["pooling"]).alias("pooling"),
        lit(manifest["normalize"]).alias("normalized"),
        col("max-absolute-error").alias("max_absolute_error"),
        lit(manifest["input-template"]).alias("input_template"),
        lit(manifest["onnx-sha256"]).alias("weights_sha256"),
    )


def refresh_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change set of vectors to insert, replace and delete after merging article edits."""
    documents = read_table(spark, data_dir, "live_documents")
    changes = read_table(spark, data_dir, "article_changes")
    affected_documents = apply_changes(documents, changes, touched_only=True)
    encoder = load_service_encoder(spark, data_dir)
    return write_change_set(
        affected_documents, encoder, scratch_path(spark, "change-set")
    )
