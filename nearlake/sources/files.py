"""Distributed file listing, hashing and copying, with one DataFrame row per file.

Spark's ``binaryFile`` source skips empty and hidden files and cannot read files over 2 GiB,
which makes it unsuitable for audits. These functions include every file and stream its bytes.

An *inventory* has one row per file: ``file_path``, ``modified_at``, ``size``, ``sha256``, and
``content`` (JSON files only). It is the only input the package and release audits need.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, octet_length, sha2, when

from nearlake import storage
from nearlake.errors import CheckFailed
from nearlake.functions.batches import ColumnLike, apply_arrow_udf, map_batches, slices
from nearlake.functions.expressions import pushdown_barrier

_DIRECT_LOOKUPS = 100
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_file": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }
)
_DIGEST_TYPE = pa.struct({"size": pa.int64(), "sha256": pa.string()})
_FOOTER_TYPE = pa.struct(
    {
        "rows": pa.int64(),
        "columns": pa.list_(pa.string()),
        "min": pa.int64(),
        "max": pa.int64(),
    }
)


def create_paths_df(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a single ``path`` column, distributed across the executors."""
    return spark.createDataFrame(pa.table({"path": pa.array(list(paths), pa.string())}))


def join_path(folder: str, rel_path: ColumnLike) -> Column:
    return concat(lit(storage.join(folder, "")), rel_path)


def file_digest(path: ColumnLike) -> Column:
    """Return a struct column with the file's ``size`` and ``sha256``."""

    def hash_files(paths: pa.Array) -> pa.Array:
        digests = [storage.digest(storage.read_blocks(p)) for p in paths.to_pylist()]
        return pa.array(digests, _DIGEST_TYPE)

    return apply_arrow_udf(hash_files, "size bigint, sha256 string", path)


def file_content(path: ColumnLike) -> Column:
    def read_files(paths: pa.Array) -> pa.Array:
        return pa.array([storage.read_bytes(p) for p in paths.to_pylist()], pa.binary())

    return apply_arrow_udf(read_files, "binary", path)


def parquet_footer(path: ColumnLike, stats_column: str | None = None) -> Column:
    """Read a Parquet footer's ``rows``, ``columns`` and an integer column's ``min`` and ``max``."""

    def read_footer(file_path: str) -> dict:
        with storage.open_file(file_path) as source:
            footer = pq.read_metadata(source)
        metadata = {
            "rows": footer.num_rows,
            "columns": footer.schema.to_arrow_schema().names,
        }
        if stats_column and footer.num_rows:
            column_index = footer.schema.names.index(stats_column)
            row_groups = map(footer.row_group, range(footer.num_row_groups))
            stats = [
                row_group.column(column_index).statistics for row_group in row_groups
            ]
            metadata |= {
                "min": min(s.min for s in stats),
                "max": max(s.max for s in stats),
            }
        return metadata

    def read_footers(paths: pa.Array) -> pa.Array:
        return pa.array([read_footer(p) for p in paths.to_pylist()], _FOOTER_TYPE)

    schema = "rows bigint, columns array<string>, min bigint, max bigint"
    return apply_arrow_udf(read_footers, schema, path)


def list_files(spark: SparkSession, folder: str, fan_out: int = 2) -> DataFrame:
    """List every file under `folder` with its relative ``file_path``, ``modified_at`` and ``size``.

    The first `fan_out` levels are listed one at a time and their subdirectories redistributed, so
    that a large subtree, such as a site with many releases, is split across tasks.
    """

    def list_directory(rel_path: str, recursive: bool) -> pa.RecordBatch:
        file_infos = storage.entries(storage.join(folder, rel_path), recursive)
        rows = [
            (f"{rel_path}/{name}".lstrip("/"), info.is_file, info.mtime, info.size)
            for name, info in file_infos.items()
            if info.is_file or not recursive
        ]
        return pa.RecordBatch.from_pylist(
            [dict(zip(_LISTING_SCHEMA.names, r)) for r in rows], _LISTING_SCHEMA
        )

    def expand_directories(entries: DataFrame, recursive: bool) -> DataFrame:
        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(batch["is_file"]).cast(_LISTING_SCHEMA)
                for entry in batch.select(["file_path", "is_file"]).to_pylist():
                    if not entry["is_file"]:
                        yield list_directory(entry["file_path"], recursive)

        expanded = map_batches(entries, expand_batches, entries.schema)
        return expanded.repartition(spark.sparkContext.defaultParallelism, "file_path")

    entries = spark.createDataFrame(pa.table(list_directory("", recursive=False)))
    for level in range(1, fan_out + 1):
        entries = expand_directories(entries, recursive=level == fan_out)
    return entries.drop("is_file")


def build_inventory(objects: DataFrame) -> DataFrame:
    """Build an inventory from a table or stream of ``file_path``, ``modified_at``, ``payload``."""
    return objects.select(
        "file_path",
        "modified_at",
        octet_length("payload").cast("bigint").alias("size"),
        sha2("payload", 256).alias("sha256"),
        when(_is_json(), col("payload")).alias("content"),
    )


def build_folder_inventory(
    spark: SparkSession, folder: str, fan_out: int = 2
) -> DataFrame:
    """Build an inventory of a directory. Files are only read for the columns that a job uses."""
    path = join_path(folder, "file_path")
    return list_files(spark, folder, fan_out).withColumns(
        {
            "sha256": file_digest(path)["sha256"],
            "content": file_content(when(_is_json(), path)),
        }
    )


def _is_json() -> Column:
    return col("file_path").endswith(".json")


def require_files(
    spark: SparkSession, paths: Sequence[str], referenced_by: str
) -> None:
    """Raise if any path is missing, citing `referenced_by`. Long lists are checked on executors."""

    def is_missing(path_batch: pa.Array) -> pa.Array:
        return pa.array([not storage.exists(path) for path in path_batch.to_pylist()])

    if len(paths) <= _DIRECT_LOOKUPS:
        missing_paths = [path for path in paths if not storage.exists(path)]
    else:
        missing = create_paths_df(spark, paths).filter(
            apply_arrow_udf(is_missing, "boolean", "path")
        )
        missing_paths = missing.limit(1).toArrow()["path"].to_pylist()
    if missing_paths:
        raise CheckFailed(
            f"{referenced_by} lists absent files, such as {missing_paths[0]}"
        )


def copy_files(files: DataFrame) -> DataFrame:
    """Lazily copy each ``source`` to its ``target``, adding the SHA-256 as ``copied``.

    The checksum is computed during the copy, so each file is read only once.
    """

    def copy_file(source: str, target: str) -> str:
        return storage.write_blocks(target, storage.read_blocks(source))["sha256"]

    def copy_batch(sources: pa.Array, targets: pa.Array) -> pa.Array:
        return pa.array(map(copy_file, sources.to_pylist(), targets.to_pylist()))

    repartitioned = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "target"
    )
    return repartitioned.select(
        "*",
        pushdown_barrier(
            copied=apply_arrow_udf(copy_batch, "string", "source", "target")
        ),
    )


def write_files(files: DataFrame) -> None:
    """Write each row's ``target`` file from its ``payload`` bytes or from its ``source`` file.

    Each file is written atomically, so task retries are safe.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            (row,) = batch.to_pylist()
            blocks = (
                [row["payload"]]
                if "payload" in row
                else storage.read_blocks(row["source"])
            )
            storage.write_blocks(row["target"], blocks)
        return iter(())

    if "source" in files.columns:
        # Spark would otherwise size partitions by the path strings, not the files they reference.
        files = files.repartition(
            files.sparkSession.sparkContext.defaultParallelism, "target"
        )
    map_batches(files, write_batches, "target string").write.format("noop").mode(
        "append"
    ).save()
