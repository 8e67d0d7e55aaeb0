"""Input table schemas and Parquet output layouts for the search service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nearlake import storage
from nearlake.operators.checks import require_count

SCHEMAS = {
    "articles": "source_order bigint, edition string, shard string, id string, title string, "
    "url string, text string",
    "live_documents": "doc_id bigint, page_id bigint, title string, text string, url string",
    "article_changes": "change_id bigint, changed_at timestamp, change_type string, "
    "page_id bigint, title string, url string, text string",
    "doc_vectors": "doc_id bigint, edition string, embedding array<float>",
    "query_vectors": "query_id bigint, edition string, embedding array<float>",
    "eval_queries": "query_id bigint, embedding array<float>",
    "search_requests": "request_id bigint, requested_at timestamp, query_text string, "
    "opened_doc_id bigint",
    "model_tokens": "token_id bigint, token string, weights array<float>",
    "parity_probes": "probe_id bigint, text string, recorded array<double>, "
    "max_absolute_error double",
    "root_centroids": "root_id bigint, centroid array<float>",
    "leaf_centroids": "cid bigint, root_id bigint, centroid array<float>",
    "store_objects": "file_path string, modified_at timestamp, payload binary",
    "stored_postings": "posting_id bigint, file_id bigint, doc_id bigint, cid bigint, lo float, "
    "scale float, code binary",
    "stored_files": "file_id bigint, cid_bucket bigint, row_count bigint, min_cid bigint, "
    "max_cid bigint",
    "stored_leaves": "cid bigint, cid_bucket bigint, lo float, scale float, code binary",
    "documents": "doc_id bigint, text string, source string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
}

ROW_GROUP_ROWS = 128

_LOOKUP_PAGE_BYTES = 16 << 10
# The Parquet footer lists every row group; this limit keeps it at about 1 MB.
_ROW_GROUPS_PER_FILE = 1024

# For fully scanned tables. Vectors and codes are too high-cardinality for dictionary encoding.
SCAN_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "3",
    "parquet.enable.dictionary": "false",
}


def table_path(data_dir: str, name: str) -> str:
    return storage.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def _write(
    frame: DataFrame, path: str, options: dict[str, str], num_rows: int | None
) -> DataFrame:
    frame.write.options(**options).parquet(path)
    written_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    if num_rows is not None:
        require_count(written_df.count(), num_rows, path)
    return written_df


def write_table(
    frame: DataFrame, path: str, expected_rows: int | None = None
) -> DataFrame:
    """Write a new table optimized for full scans, validate its row count and return it."""
    return _write(frame, path, SCAN_WRITE_OPTIONS, expected_rows)


def write_packed_table(
    frame: DataFrame, path: str, expected_rows: int | None = None
) -> DataFrame:
    """Like `write_table`, but uncompressed: packed vectors compress poorly and are read often."""
    return _write(
        frame, path, SCAN_WRITE_OPTIONS | {"compression": "none"}, expected_rows
    )


def write_lookup_table(
    frame: DataFrame,
    path: str,
    key: Sequence[str] = ("doc_id",),
    expected_rows: int | None = None,
    *,
    already_sorted: bool = False,
    row_group_rows: int = ROW_GROUP_ROWS,
) -> DataFrame:
    """Write a new table sorted by `key` for point lookups, validate its row count and return it.

    A lookup reads one small row group, located using column statistics and the page index.
    """
    options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "6",
        "parquet.block.row.count.limit": str(row_group_rows),
        "parquet.page.size": str(_LOOKUP_PAGE_BYTES),
        "parquet.page.size.row.check.min": "16",
        "maxRecordsPerFile": str(_ROW_GROUPS_PER_FILE * row_group_rows),
    }
    return _write(
        frame if already_sorted else frame.orderBy(*key), path, options, expected_rows
    )
