"""Merge a page change feed, which may contain late or duplicate events, into a document table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from nearlake.operators.documents import (
    CONTENT_COLUMNS,
    DOCUMENT_COLUMNS,
    clean_articles,
    meets_min_length,
    url_or_default,
)
from nearlake.operators.joins import lookup_join
from nearlake.operators.ordering import number_rows, top_k
from nearlake.runtime import materialize

LIVE = "live"
INSERT = "insert"
REPLACE = "replace"
DELETE = "delete"


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return each page's latest change. Each task shuffles one row per page, even for hot keys."""
    newest_first = [desc("changed_at"), desc("change_id")]
    valid_df = changes_df.filter(col("page_id").isNotNull())
    return top_k(valid_df, 1, ["page_id"], newest_first, "_age").drop("_age")


def derive_page_states(latest_changes_df: DataFrame) -> DataFrame:
    """Classify each page as ``live`` (with cleaned content), ``deleted`` or ``rejected``."""
    status = (
        when(col("change_type") == "delete", "deleted")
        .when(meets_min_length(), LIVE)
        .otherwise("rejected")
    )
    cleaned_df = clean_articles(latest_changes_df).withColumns(
        {"url": url_or_default(), "status": status}
    )
    content_columns = [
        when(col("status") == LIVE, col(name)).alias(name) for name in CONTENT_COLUMNS
    ]
    return cleaned_df.select(
        "page_id", "change_id", "changed_at", "status", *content_columns
    )


def next_doc_id(documents_df: DataFrame) -> int:
    max_doc_id = documents_df.agg(F.max("doc_id")).first()[0]
    return 0 if max_doc_id is None else max_doc_id + 1


def apply_changes(
    documents_df: DataFrame,
    changes_df: DataFrame,
    *,
    first_new_id: int | None = None,
    touched_only: bool = False,
) -> DataFrame:
    """Apply the changes and return existing and new documents with their content and outcome.

    ``outcome`` is ``kept``, ``updated``, ``inserted`` or ``deleted``. ``operation`` is the action
    required on the document's vector: ``insert``, ``replace``, ``delete`` or null for none.
    Existing documents keep their ids; new ids start at `first_new_id`, which defaults to the next
    unused id. `touched_only` excludes documents whose pages have no change event.
    """
    if first_new_id is None:
        first_new_id = next_doc_id(documents_df)
    page_states_df = materialize(
        derive_page_states(get_latest_changes(changes_df)).drop(
            "change_id", "changed_at"
        )
    )
    existing_df = _update_documents(
        documents_df, page_states_df, "inner" if touched_only else "left"
    )
    return existing_df.unionByName(
        _insert_documents(documents_df, page_states_df, first_new_id)
    )


def drop_deleted_documents(merged_df: DataFrame) -> DataFrame:
    """Filter deleted documents out of the result of `apply_changes`."""
    return merged_df.filter(col("outcome") != "deleted")


def _update_documents(
    documents_df: DataFrame, page_states_df: DataFrame, how: str
) -> DataFrame:
    def has_changed(name: str) -> Column:
        return col(f"_edit.{name}") != col(name)

    edits_df = page_states_df.select(
        "page_id", struct("status", *CONTENT_COLUMNS).alias("_edit")
    )
    is_deleted = col("_edit.status") != LIVE
    needs_reembedding = has_changed("title") | has_changed("text")
    outcome = (
        when(is_deleted, "deleted")
        .when(needs_reembedding | has_changed("url"), "updated")
        .otherwise("kept")
    )
    return lookup_join(
        documents_df.select(*DOCUMENT_COLUMNS), edits_df, ["page_id"], how
    ).select(
        "doc_id",
        "page_id",
        *(coalesce(f"_edit.{name}", name).alias(name) for name in CONTENT_COLUMNS),
        outcome.alias("outcome"),
        when(is_deleted, DELETE).when(needs_reembedding, REPLACE).alias("operation"),
    )


def _insert_documents(
    documents_df: DataFrame, page_states_df: DataFrame, first_id: int
) -> DataFrame:
    existing_pages_df = documents_df.select("page_id").distinct()
    new_pages_df = page_states_df.filter(col("status") == LIVE).join(
        existing_pages_df, "page_id", "left_anti"
    )
    new_documents_df, _ = number_rows(new_pages_df, ["page_id"], "doc_id", first_id)
    return new_documents_df.select(
        *DOCUMENT_COLUMNS,
        lit("inserted").alias("outcome"),
        lit(INSERT).alias("operation"),
    )
