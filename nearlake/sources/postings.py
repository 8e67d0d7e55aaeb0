"""Read and write postings in a layout optimized for per-cluster reads, and collect file stats."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    format_string,
    lit,
    pmod,
    substring_index,
    xxhash64,
)

from nearlake import storage
from nearlake.functions.batches import ColumnLike
from nearlake.functions.expressions import is_in, in_covering_ranges
from nearlake.functions.lvq import CODE_COLUMNS, CODE_SCHEMA
from nearlake.layout import POSTINGS_FOLDER
from nearlake.models.codebook import Codebook
from nearlake.operators.checks import require_count
from nearlake.sources.files import file_digest, parquet_footer, create_paths_df
from nearlake.sources.tables import SCAN_WRITE_OPTIONS, empty_table

TARGET_FILE_BYTES = 64 << 20

# Rows are sorted by cluster, so small row groups and pages let a reader skip the other clusters.
_POSTINGS_WRITE_OPTIONS = SCAN_WRITE_OPTIONS | {
    "parquet.block.row.count.limit": "8192",
    "parquet.page.row.count.limit": "512",
    "parquet.column.statistics.enabled#code": "false",
}
_ROW_OVERHEAD_BYTES = 16
_MIN_ROWS_PER_TASK = 1000
_UNSPLIT_CLUSTER_ROWS = 16_384
_MAX_FILTER_VALUES = 4096


@dataclass(frozen=True)
class PostingFiles:
    """Manifest entries and per-leaf row counts for a set of posting files."""

    files: list[dict[str, Any]]
    cluster_rows: np.ndarray

    def __post_init__(self):
        row_count = sum(entry["rows"] for entry in self.files)
        require_count(
            row_count, int(self.cluster_rows.sum()), "the set of posting files"
        )

    def __add__(self, other: "PostingFiles") -> "PostingFiles":
        return PostingFiles(
            self.files + other.files, self.cluster_rows + other.cluster_rows
        )


class LeafFile(NamedTuple):
    """A posting file for leaves `first` to `last`. `shift` is the offset to add to stored cids."""

    path: str
    first: int
    last: int
    shift: int = 0


def count_by_leaf(postings: DataFrame, codebook: Codebook) -> np.ndarray:
    counts = postings.groupBy("cid").count().toArrow()
    cluster_rows = np.zeros(codebook.nlist, np.int64)
    cluster_rows[np.searchsorted(codebook.cids, counts["cid"])] = counts["count"]
    return cluster_rows


def write_postings(
    postings: DataFrame,
    folder: str,
    codebook: Codebook,
    key: Sequence[str],
    *,
    name: str = POSTINGS_FOLDER,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> PostingFiles:
    """Write `postings` to a new index subfolder `name`, partitioned by bucket.

    The input is scanned three times (count, sample, write), so cache it if expensive to recompute.
    """
    cluster_rows = count_by_leaf(postings, codebook)
    path = storage.join(folder, storage.find_unused_name(folder, name))
    write_sorted(
        postings, path, key, cluster_rows, codebook.dimension, target_file_bytes
    )
    entries = describe_posting_files(
        postings.sparkSession, list(storage.list_data_files(path))
    )
    return PostingFiles(relativize_entries(entries, folder), cluster_rows)


def write_sorted(
    postings: DataFrame,
    path: str,
    key: Sequence[str],
    cluster_rows: np.ndarray,
    dimension: int,
    target_file_bytes: int = TARGET_FILE_BYTES,
    folders: Sequence[str] = (),
) -> None:
    """Range-partition postings by cluster and write sorted files of the target size.

    This is the only shuffle in an index build. Skewed clusters are salted across consecutive
    files so that no single task has to write or search one in full. `folders` lists additional
    partition columns, which precede the bucket.
    """
    num_rows = int(cluster_rows.sum())
    rows_per_file = max(1, target_file_bytes // (dimension + _ROW_OVERHEAD_BYTES))
    cores = postings.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        1,
        math.ceil(num_rows / rows_per_file),
        min(cores, num_rows // _MIN_ROWS_PER_TASK),
    )
    max_rows = min(rows_per_file, max(num_rows // tasks, _UNSPLIT_CLUSTER_ROWS))
    salts = (
        1
        if cluster_rows.max() <= max_rows
        else math.ceil(4 * cluster_rows.max() / max_rows)
    )
    bucket = format_string("%06d", "cid_bucket").alias("cid_bucket")
    (
        postings.repartitionByRange(
            tasks, *folders, "cid", pmod(xxhash64(*key), lit(salts))
        )
        .select(*folders, bucket, *key, "cid", *CODE_COLUMNS)
        .sortWithinPartitions(*folders, "cid_bucket", "cid", *key)
        .write.options(**_POSTINGS_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file)
        .parquet(path, mode="append", partitionBy=[*folders, "cid_bucket"])
    )


def parent_folder_name(file_path: ColumnLike) -> Column:
    """Extract the parent folder name from a file path."""
    return substring_index(substring_index(file_path, "/", -2), "/", 1)


def _bucket_from_path(file_path: ColumnLike) -> Column:
    return substring_index(parent_folder_name(file_path), "=", -1).cast("bigint")


def postings_stats(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Compute manifest statistics for each posting file by reading it on an executor."""
    file_metadata = create_paths_df(spark, paths).select(
        "path",
        parquet_footer("path", "cid").alias("footer"),
        file_digest("path").alias("digest"),
    )
    return file_metadata.select(
        "path",
        _bucket_from_path("path").alias("cid-bucket"),
        col("footer.min").alias("min-cid"),
        col("footer.max").alias("max-cid"),
        "footer.rows",
        "digest.*",
    )


def describe_posting_files(
    spark: SparkSession, paths: Sequence[str]
) -> list[dict[str, Any]]:
    return (
        postings_stats(spark, paths).toArrow().sort_by("path").to_pylist()
        if paths
        else []
    )


def relativize_entries(
    entries: Sequence[dict[str, Any]], folder: str
) -> list[dict[str, Any]]:
    """Return the file entries with paths relative to the manifest's `folder`."""
    return [
        entry | {"path": storage.relative(entry["path"], folder)} for entry in entries
    ]


def prune_files_by_cluster(
    entries: Sequence[dict[str, Any]], cids: np.ndarray | None
) -> list[str]:
    """Return the paths of files whose cluster range contains any of `cids` (sorted ascending)."""
    return [
        entry["path"]
        for entry in entries
        if cids is None
        or cids.searchsorted(entry["min-cid"])
        < cids.searchsorted(entry["max-cid"], "right")
    ]


def read_posting_files(
    spark: SparkSession, paths: Sequence[str], key_schema: str
) -> DataFrame:
    """Read only the given posting files, adding ``cid_bucket`` and source ``file`` columns."""
    schema = f"{key_schema}, cid bigint, {CODE_SCHEMA}"
    if paths:
        df = (
            spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )
        df = df.withColumn("file", col("_metadata.file_path"))
    else:
        df = empty_table(spark, f"{schema}, file string")
    return df.withColumn("cid_bucket", _bucket_from_path("file"))


def read_posting_batches(path: str, cids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield one file's postings for `cids` (sorted ascending), for use on executors.

    Row groups whose statistics rule out a match are skipped.
    """
    if len(cids) == 0:
        return
    filesystem, fs_path = storage.resolve_filesystem(path)
    with pq.ParquetFile(fs_path, filesystem=filesystem) as file:
        cid_index = [file.schema.column(i).path for i in range(len(file.schema))].index(
            "cid"
        )
        for row_group in range(file.num_row_groups):
            stats = file.metadata.row_group(row_group).column(cid_index).statistics
            if cids.searchsorted(stats.min) < cids.searchsorted(stats.max, "right"):
                table = file.read_row_group(row_group, use_threads=False)
                mask = np.isin(table["cid"].to_numpy(), cids)
                yield from (table if mask.all() else table.filter(mask)).to_batches()


def filter_by_clusters(postings: DataFrame, cids: np.ndarray) -> DataFrame:
    """Filter postings to the given leaves. The number of `cids` is bounded by the codebook size."""
    if len(cids) <= _MAX_FILTER_VALUES:
        return postings.filter(is_in("cid", cids))
    cids_df = postings.sparkSession.createDataFrame(pa.table({"cid": cids}))
    return postings.filter(in_covering_ranges("cid", cids)).join(
        broadcast(cids_df), "cid", "left_semi"
    )
