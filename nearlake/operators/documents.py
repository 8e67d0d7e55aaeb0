"""Transform raw articles into document table rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    substring,
    when,
)

from nearlake.functions.expressions import pushdown_barrier
from nearlake.functions.text import (
    MAX_LEAD_CHARS,
    MIN_LEAD_CHARS,
    first_long_paragraph,
    lead_paragraph,
    normalize_text,
    parse_page_id,
)
from nearlake.operators.ordering import number_rows

DOCUMENT_COLUMNS = ("doc_id", "page_id", "title", "text", "url")
CONTENT_COLUMNS = ("title", "text", "url")

# Placeholder for a missing URL, since document tables do not allow nulls.
MISSING_URL = "None"


def extract_lead_paragraphs(articles: DataFrame) -> DataFrame:
    """Normalize ``title`` and replace ``text`` with ``lead_text`` and extraction flags.

    ``fallback`` flags text without a long paragraph, and ``was_cut`` flags a truncated lead.
    """
    with_paragraph = articles.select(
        "*", pushdown_barrier(_paragraph=first_long_paragraph("text"))
    )
    untruncated_lead = coalesce("_paragraph", normalize_text("text"))
    return (
        with_paragraph.withColumn("_whole", untruncated_lead)
        .withColumns(
            {
                "title": normalize_text("title"),
                "lead_text": substring("_whole", 1, MAX_LEAD_CHARS),
                "fallback": col("_paragraph").isNull(),
                "was_cut": length("_whole") > MAX_LEAD_CHARS,
            }
        )
        .drop("text", "_paragraph", "_whole")
    )


def clean_articles(articles: DataFrame) -> DataFrame:
    """Normalize ``title`` and reduce ``text`` to its lead paragraph, preserving other columns."""
    other_columns = [name for name in articles.columns if name not in ("title", "text")]
    cleaned_columns = pushdown_barrier(
        title=normalize_text("title"), text=lead_paragraph("text")
    )
    return articles.select(*other_columns, cleaned_columns)


def meets_min_length(min_chars: int = MIN_LEAD_CHARS) -> Column:
    """Return whether a cleaned article has a non-empty title and at least `min_chars` of text."""
    return (length("text") >= min_chars) & (col("title") != "")


def url_or_default() -> Column:
    return coalesce(col("url").cast("string"), lit(MISSING_URL))


def filter_documents(
    cleaned_articles: DataFrame, min_chars: int = MIN_LEAD_CHARS
) -> DataFrame:
    return cleaned_articles.filter(meets_min_length(min_chars))


def conform_documents(articles: DataFrame) -> DataFrame:
    """Fill null ``url`` values and add ``page_id``, which is null if ``id`` is invalid."""
    return articles.withColumns(
        {"page_id": parse_page_id("id"), "url": url_or_default()}
    )


def prepare_candidate_documents(articles: DataFrame) -> DataFrame:
    """Clean, filter and conform articles. Rows with a null ``page_id`` should be quarantined."""
    return conform_documents(filter_documents(clean_articles(articles)))


def assign_doc_ids(
    candidates: DataFrame, order_by: str = "source_order", start: int = 0
) -> tuple[DataFrame, int]:
    """Assign a dense ``doc_id`` in source order to rows with a ``page_id``, and count them."""
    valid_candidates = candidates.filter(col("page_id").isNotNull())
    content = valid_candidates.select(order_by, "page_id", *CONTENT_COLUMNS)
    return number_rows(content, [order_by], "doc_id", start)


def audit_ingestion(articles: DataFrame, by: str = "edition") -> DataFrame:
    """Count accepted and rejected articles per group, broken down by rejection reason."""
    status = (
        when(col("text") == "", "no_text")
        .when(length("text") < MIN_LEAD_CHARS, "short_text")
        .when(col("title") == "", "no_title")
        .when(col("page_id").isNull(), "bad_id")
        .otherwise("kept")
    )
    return (
        clean_articles(articles)
        .withColumn("page_id", parse_page_id("id"))
        .groupBy(by, status.alias("verdict"))
        .agg(
            count("*").alias("articles"),
            count_distinct("page_id").alias("pages"),
            count_if(col("url").isNull()).alias("null_urls"),
        )
        .withColumn(
            "share", col("articles") / F.sum("articles").over(Window.partitionBy(by))
        )
    )
