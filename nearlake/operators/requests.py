"""Preprocessing for text search request logs, which may contain duplicate deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from nearlake.functions.text import is_blank
from nearlake.models.encoder import Encoder
from nearlake.operators.embedding import tokenize


def deduplicate_text_requests(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the deduplicated requests that have a non-blank ``query_text``.

    Also supports streaming, where duplicates are dropped no matter how late they arrive.
    """
    text_requests = requests.filter(~is_blank("query_text")).select(
        "request_id", "query_text", *extra_cols
    )
    # Redelivered requests are exact duplicates. Batch mode compares whole rows, which is a hash
    # aggregation; streaming compares ids to keep the query text out of the state store.
    return (
        text_requests.dropDuplicates(["request_id"])
        if text_requests.isStreaming
        else text_requests.distinct()
    )


def popular_searches(
    requests: DataFrame, encoder: Encoder, limit: int = 100
) -> DataFrame:
    """Return the `limit` most frequent searches, grouping texts that have identical tokens.

    Each row has ``search_id`` (the lowest request id), the ``requests`` count and a representative
    ``query_text``.
    """
    text_counts = (
        deduplicate_text_requests(requests)
        .groupBy("query_text")
        .agg(F.min("request_id").alias("search_id"), count("*").alias("requests"))
    )
    return (
        tokenize(text_counts, encoder, "query_text")
        .groupBy("input_ids")
        .agg(
            F.min("search_id").alias("search_id"),
            F.sum("requests").alias("requests"),
            F.min("query_text").alias("query_text"),
        )
        .drop("input_ids")
        .orderBy(desc("requests"), "search_id")
        .limit(limit)
    )
