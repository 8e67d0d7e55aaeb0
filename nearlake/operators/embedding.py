"""Tokenize and embed DataFrames of documents and queries."""

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    array_repeat,
    col,
    concat,
    count,
    count_if,
    forall,
    greatest,
    lit,
    pmod,
    size,
    when,
    zip_with,
)

from nearlake.errors import require_positive
from nearlake.functions.batches import ColumnLike
from nearlake.functions.encoding import (
    embedding,
    pooled_states,
    token_embedding,
    token_ids,
    token_states,
)
from nearlake.functions.expressions import null_as_false
from nearlake.functions.text import INPUT_TEMPLATE, render_input
from nearlake.models.encoder import BATCH_SIZE, Encoder
from nearlake.operators.checks import require_empty


def tokenize(df: DataFrame, encoder: Encoder, text: ColumnLike) -> DataFrame:
    """Tokenize `text`, adding ``input_ids``, a ``tokens`` count and a ``truncated`` flag."""
    max_tokens = encoder.max_length - 2
    start, end = (
        array(lit(token_id).cast("bigint"))
        for token_id in (encoder.tokenizer.start_id, encoder.tokenizer.end_id)
    )
    return (
        df.withColumn("_ids", token_ids(encoder, text))
        .withColumn("input_ids", concat(start, F.slice("_ids", 1, max_tokens), end))
        .withColumns(
            {"tokens": size("input_ids"), "truncated": size("_ids") > max_tokens}
        )
        .drop("_ids")
    )


def pad_tokens(tokens: DataFrame, encoder: Encoder, multiple: int = 8) -> DataFrame:
    """Pad ``input_ids`` to a multiple of `multiple` and add the ``attention_mask``."""
    require_positive(multiple=multiple)
    length = size("input_ids")
    pad_length = pmod(-length, lit(multiple))
    pad_id = lit(encoder.tokenizer.pad_id).cast("bigint")
    mask = concat(array_repeat(lit(1), length), array_repeat(lit(0), pad_length))
    return tokens.withColumn("attention_mask", mask).withColumn(
        "input_ids", concat("input_ids", array_repeat(pad_id, pad_length))
    )


def infer_token_states(
    padded_tokens: DataFrame, encoder: Encoder, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add the model's hidden ``states``, one vector per position in ``input_ids``."""
    states = token_states(encoder, "input_ids", "attention_mask", batch_size)
    return padded_tokens.withColumn("states", states)


def pool_token_states(
    padded_tokens: DataFrame, encoder: Encoder, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add ``pooled``, the attention-masked mean of the hidden states, before L2 normalization."""
    pooled = pooled_states(encoder, "input_ids", "attention_mask", batch_size)
    return padded_tokens.withColumn("pooled", pooled)


def embed_documents(
    documents: DataFrame,
    encoder: Encoder,
    *,
    keep: Sequence[str] = ("doc_id",),
    template: str = INPUT_TEMPLATE,
    batch_size: int = BATCH_SIZE,
    packed: bool = False,
) -> DataFrame:
    """Return the `keep` columns and the ``embedding`` of each document's rendered model input."""
    vector = embedding(
        encoder, render_input(template), batch_size=batch_size, packed=packed
    )
    return documents.select(*keep, vector.alias("embedding"))


def embed_queries(
    queries: DataFrame,
    encoder: Encoder,
    recorded_model: Mapping[str, Any] | None,
    *,
    text: str = "query_text",
    packed: bool = False,
) -> DataFrame:
    """Replace `text` with its ``embedding``. `encoder` must match the documents' recorded model."""
    encoder.require_match(recorded_model)
    return queries.withColumn(
        "embedding", embedding(encoder, text, packed=packed)
    ).drop(text)


def embed_tokens(
    tokens: DataFrame, encoder: Encoder, recorded_model: Mapping[str, Any] | None
) -> DataFrame:
    """Embed the output of `tokenize`, with the same model check as `embed_queries`."""
    encoder.require_match(recorded_model)
    content_ids = F.slice("input_ids", 2, size("input_ids") - 2)
    return tokens.withColumn("embedding", token_embedding(encoder, content_ids))


def token_coverage_report(
    documents: DataFrame, encoder: Encoder, by: str = "edition"
) -> DataFrame:
    """Count truncated and out-of-vocabulary tokens per group."""
    num_tokens = size("_ids")
    num_truncated = greatest(num_tokens - (encoder.max_length - 2), lit(0))
    num_known = size(
        array_remove("_ids", lit(encoder.tokenizer.unknown_id).cast("bigint"))
    )
    return (
        documents.select(by, token_ids(encoder, render_input()).alias("_ids"))
        .groupBy(by)
        .agg(
            count("*").alias("documents"),
            F.sum(num_tokens).alias("tokens"),
            F.sum(num_tokens - num_known).alias("unknown_tokens"),
            count_if(num_truncated > 0).alias("truncated_documents"),
            F.sum(num_truncated).alias("lost_tokens"),
            F.max(num_tokens).alias("max_tokens"),
        )
    )


def check_parity(
    probes: DataFrame, encoder: Encoder, *, strict: bool = False
) -> DataFrame:
    """Compare the embedding of each probe's ``text`` with the one ``recorded`` by another runtime.

    ``max_error`` is null if the recorded vector is malformed. A probe has ``passed`` if that error
    is within its ``max_absolute_error``. With `strict`, any failed probe raises an error.
    """
    errors = zip_with(
        "_vector", "recorded", lambda actual, expected: F.abs(actual - expected)
    )
    # A missing value on either side gives a null error, and NaN is not less than infinity.
    all_finite = forall("_errors", lambda error: error < math.inf)
    report = (
        probes.withColumn("_vector", embedding(encoder, "text"))
        .withColumn("_errors", errors)
        .withColumn("max_error", when(all_finite, array_max("_errors")))
        .withColumn(
            "passed", null_as_false(col("max_error") <= col("max_absolute_error"))
        )
        .drop("text", "recorded", "max_absolute_error", "_vector", "_errors")
    )
    if strict:
        require_empty(
            report.filter(~col("passed")), "probes that the model does not reproduce"
        )
    return report
