"""Build a document table from a dump and publish new versions of it from a change feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from nearlake import storage
from nearlake.errors import CheckFailed, require_positive
from nearlake.layout import DOCUMENTS, QUARANTINE
from nearlake.operators.changes import (
    apply_changes,
    next_doc_id,
    drop_deleted_documents,
)
from nearlake.operators.checks import require_empty
from nearlake.operators.documents import (
    DOCUMENT_COLUMNS,
    assign_doc_ids,
    prepare_candidate_documents,
)
from nearlake.operators.ordering import take_first
from nearlake.runtime import cached, scratch_scope
from nearlake.sources.corpus import CORPUS_COLUMNS
from nearlake.sources.tables import write_lookup_table, write_table
from nearlake.sources.versions import VersionStore

# A preview of N documents reads at most max(2 * N, N + 10,000) articles.
_READ_AHEAD_FACTOR = 2
_READ_AHEAD_ROWS = 10_000


@dataclass(frozen=True)
class DocumentTable:
    """A written document table, its row count, and the quarantined input rows."""

    documents: DataFrame
    rows: int
    quarantine: DataFrame


def build_documents(
    articles: DataFrame,
    folder: str,
    rows: int | None = None,
    *,
    order_by: str = "source_order",
    strict: bool = False,
) -> DocumentTable:
    """Clean, filter and number raw articles into ``documents.parquet`` in a new `folder`.

    With `rows`, exactly the first that many documents are kept, and fewer is an error. Qualifying
    articles whose id is no number go to ``quarantine``, or fail a `strict` build. Every error is
    raised before anything is written.
    """
    articles = articles.select(order_by, *CORPUS_COLUMNS)
    if rows is not None:
        require_positive(rows=rows)

    with scratch_scope(), cached(prepare_candidate_documents(articles)) as candidates:
        numbered, row_count = assign_doc_ids(candidates, order_by)
        invalid = candidates.filter(col("page_id").isNull()).drop("page_id")
        if rows is not None:
            if row_count < rows:
                raise CheckFailed(
                    f"found {row_count} documents where {rows} were asked for"
                )
            cutoff = (
                numbered.filter(col("doc_id") == rows - 1)
                .select(order_by)
                .collect()[0][0]
            )
            numbered, row_count = numbered.filter(col("doc_id") < rows), rows
            invalid = invalid.filter(col(order_by) < cutoff)
        if strict:
            require_empty(
                invalid.select(order_by, "id"), "articles have an id that is no number"
            )
        quarantine = write_table(invalid, storage.join(folder, QUARANTINE))
        candidates.unpersist()

        path = storage.join(folder, DOCUMENTS)
        table = numbered.select(*DOCUMENT_COLUMNS)
        documents = write_lookup_table(
            table, path, expected_rows=row_count, already_sorted=True
        )
    return DocumentTable(documents, row_count, quarantine)


def preview_documents(
    articles: DataFrame, folder: str, rows: int, *, order_by: str = "source_order"
) -> DocumentTable:
    """Run `build_documents` on only the first articles of a dump, raising if too few qualify."""
    require_positive(rows=rows)
    head = take_first(
        articles, max(_READ_AHEAD_FACTOR * rows, rows + _READ_AHEAD_ROWS), order_by
    )
    return build_documents(head, folder, rows, order_by=order_by)


def merge_article_changes(
    documents: DataFrame, changes: DataFrame, root: str
) -> DocumentTable:
    """Merge `changes` into `documents` as a new version in `root`, with an ``outcome`` per row.

    Each version records the next available ID, so IDs are never reused, even if the document with
    the highest ID was deleted. Changes with a null ``page_id`` go to the version's ``quarantine``.
    """
    versions = VersionStore(root)
    previous = versions.latest()
    first_new_id = max(
        next_doc_id(documents), previous.manifest["next-doc-id"] if previous else 0
    )
    merged = drop_deleted_documents(
        apply_changes(documents, changes, first_new_id=first_new_id)
    )

    folder = versions.begin()
    written = write_lookup_table(
        merged.drop("operation"), storage.join(folder, DOCUMENTS)
    )
    invalid_changes = changes.filter(col("page_id").isNull())
    quarantine = write_table(invalid_changes, storage.join(folder, QUARANTINE))
    rows, inserted = written.agg(
        count("*"), count_if(col("outcome") == "inserted")
    ).first()
    versions.commit(folder, {"rows": rows, "next-doc-id": first_new_id + inserted})
    return DocumentTable(written, rows, quarantine)
