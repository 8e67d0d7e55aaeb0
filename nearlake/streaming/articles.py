"""Incrementally update documents and embeddings from streams of articles and edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import DataStreamWriter

from nearlake import storage
from nearlake.functions.encoding import embedding
from nearlake.functions.text import render_input
from nearlake.layout import QUARANTINE
from nearlake.models.encoder import Encoder
from nearlake.operators.changes import LIVE, get_latest_changes, derive_page_states
from nearlake.operators.documents import assign_doc_ids, prepare_candidate_documents
from nearlake.operators.embedding import embed_documents
from nearlake.sources.tables import SCHEMAS, write_lookup_table, write_table
from nearlake.streaming.commits import (
    State,
    UpsertTable,
    commit_each_batch,
    read_appended,
)

PAGES = UpsertTable(
    "pages",
    "page_id bigint, change_id bigint, changed_at timestamp, status string, "
    "title string, text string, url string, embedding array<float>",
    ["page_id"],
)


def embed_articles(
    articles: DataFrame, encoder: Encoder, output: str
) -> DataStreamWriter:
    """Clean, assign IDs to and embed a stream of raw articles, writing `documents` and `vectors`.

    Each batch continues the previous batch's ID sequence, so IDs are contiguous and stable.
    """

    def write_batch(batch_df: DataFrame, folder: str, state: State) -> State:
        first_id = state.get("next-doc-id", 0)
        docs, num_docs = assign_doc_ids(batch_df, start=first_id)
        write_lookup_table(docs, storage.join(folder, "documents"), already_sorted=True)
        write_table(
            embed_documents(docs, encoder), storage.join(folder, "vectors"), num_docs
        )
        write_table(
            batch_df.filter(col("page_id").isNull()), storage.join(folder, QUARANTINE)
        )
        return {"next-doc-id": first_id + num_docs}

    return commit_each_batch(prepare_candidate_documents(articles), output, write_batch)


def documents(spark: SparkSession, output: str) -> DataFrame:
    schema = f"source_order bigint, {SCHEMAS['live_documents']}"
    return read_appended(spark, output, "documents", schema)


def vectors(spark: SparkSession, output: str) -> DataFrame:
    return read_appended(
        spark, output, "vectors", "doc_id bigint, embedding array<float>"
    )


def track_pages(changes: DataFrame, encoder: Encoder, output: str) -> DataStreamWriter:
    """Upsert the latest state and embedding of each edited page into the `PAGES` table.

    Late-arriving changes are always applied unless the table already has a newer one, so deleted
    pages are retained as tombstones. Only the changes that are applied get cleaned and embedded.
    """
    change_order = struct("changed_at", "change_id")

    def write_batch(batch_df: DataFrame, folder: str, state: State) -> State:
        write_table(
            batch_df.filter(col("page_id").isNull()), storage.join(folder, QUARANTINE)
        )
        existing = PAGES.read(
            batch_df.sparkSession, output, batch_df.select("page_id").distinct()
        )
        updates = (
            get_latest_changes(batch_df)
            .join(
                existing.select("page_id", change_order.alias("_stored")),
                "page_id",
                "left",
            )
            .filter(col("_stored").isNull() | (change_order > col("_stored")))
        )
        vector = embedding(encoder, when(col("status") == LIVE, render_input()))
        pages = derive_page_states(updates).withColumn("embedding", vector)
        return PAGES.upsert(pages, output, folder, state)

    return commit_each_batch(changes, output, write_batch)
