"""Write the vector tables used to build indexes."""

from collections.abc import Mapping
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from nearlake.functions.encoding import embedding
from nearlake.functions.expressions import pushdown_barrier
from nearlake.functions.text import render_input
from nearlake.functions.vectors import (
    DIMENSION,
    USABLE,
    ZERO,
    l2_norm,
    l2_normalize,
    vector_status,
)
from nearlake.models.encoder import BATCH_SIZE, Encoder
from nearlake.operators.changes import DELETE
from nearlake.operators.embedding import embed_documents
from nearlake.sources.model_files import load_encoder
from nearlake.sources.tables import SCAN_WRITE_OPTIONS, write_packed_table, write_table


def write_embeddings(
    documents: DataFrame,
    encoder: Encoder,
    path: str,
    batch_size: int = BATCH_SIZE,
    vector_format: Literal["array", "packed"] = "array",
) -> DataFrame:
    """Embed every document into a new table of ``doc_id, embedding``, and check its row count.

    With the packed format, an index can be trained directly on the table without a staging copy.
    """
    packed = vector_format == "packed"
    embeddings = embed_documents(
        documents, encoder, batch_size=batch_size, packed=packed
    )
    write_fn = write_packed_table if packed else write_table
    return write_fn(embeddings, path, expected_rows=documents.count())


def embed_with_transformer(
    documents: DataFrame,
    model_folder: str,
    path: str,
    *,
    onnx_file: str | None = None,
    pinned: Mapping[str, Any] | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Run `write_embeddings` with the transformer in `model_folder`; see `load_encoder`."""
    encoder = load_encoder(model_folder, onnx_file, pinned)
    return write_embeddings(documents, encoder, path, batch_size)


def write_change_set(applied_df: DataFrame, encoder: Encoder, path: str) -> DataFrame:
    """Write ``doc_id, operation, embedding`` for the rows of `apply_changes` whose vector changes.

    Only inserted and updated documents are embedded; deleted documents get a null embedding.
    """
    vector = embedding(encoder, when(col("operation") != DELETE, render_input()))
    changed_df = applied_df.dropna(subset=["operation"])
    return write_table(
        changed_df.select("doc_id", "operation", vector.alias("embedding")), path
    )


def register_vectors(
    vectors: DataFrame,
    view_name: str,
    path: str,
    *,
    column: str = "embedding",
    dimension: int = DIMENSION,
) -> DataFrame:
    """Write L2-normalized vectors with their original ``norm`` and register them as a temp view.

    Malformed vectors are left unnormalized and exposed with a ``reason`` in the view
    ``<view_name>_quarantine``. Both views are partitions of one table, so the input is read once.
    """
    reason = vector_status(column, dimension)
    status_df = vectors.select("*", pushdown_barrier(reason=reason))
    is_accepted = col("reason").isin(USABLE, ZERO)
    accepted_vector = when(is_accepted, col(column))
    output_df = status_df.withColumns(
        {
            "norm": l2_norm(accepted_vector),
            column: coalesce(
                l2_normalize(accepted_vector), col(column).cast("array<float>")
            ),
            "status": when(is_accepted, "accepted").otherwise("quarantined"),
        }
    )
    output_df.write.options(**SCAN_WRITE_OPTIONS).parquet(path, partitionBy="status")

    spark = vectors.sparkSession
    written_df = spark.read.schema(output_df.schema).parquet(path)
    quarantined_df = written_df.filter(col("status") == "quarantined").drop(
        "status", "norm"
    )
    quarantined_df.createOrReplaceTempView(f"{view_name}_quarantine")
    accepted_df = written_df.filter(col("status") == "accepted").drop(
        "status", "reason"
    )
    accepted_df.createOrReplaceTempView(view_name)
    return spark.table(view_name)
