"""Announce an index package as ready once every file in its manifest is uploaded and verified."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when
from pyspark.sql.streaming import DataStreamWriter

from nearlake import storage
from nearlake.operators.packages import (
    resolve_package_path,
    is_intact,
    parse_packages,
    with_listed_files,
)
from nearlake.runtime import cached
from nearlake.sources.files import build_inventory
from nearlake.sources.tables import write_table
from nearlake.streaming.commits import (
    State,
    UpsertTable,
    commit_each_batch,
    read_appended,
)

_PROGRESS = UpsertTable(
    "progress",
    "manifest_path string, listed_files bigint, intact_files bigint, modified_at timestamp",
    ["manifest_path"],
)


def watch_uploads(objects: DataFrame, output: str) -> DataStreamWriter:
    """Track package upload progress from a stream of files. Each path must appear at most once.

    A file may arrive arbitrarily long before or after its manifest, so manifest entries are
    matched to uploaded files with a stream-stream join that has no watermark. The join state holds
    paths and hashes, never file contents.
    """
    files = build_inventory(objects)
    manifests = with_listed_files(parse_packages(files))
    manifest_events = manifests.selectExpr(
        "manifest_path",
        "size(listed) AS listed_files",
        "0 AS intact_files",
        "modified_at",
    )
    intact_file_events = (
        manifests.select("manifest_path", explode("listed").alias("listed"))
        .withColumn("file_path", resolve_package_path("listed.path"))
        .join(files.drop("content"), "file_path")
        .filter(is_intact())
        .selectExpr(
            "manifest_path", "0 AS listed_files", "1 AS intact_files", "modified_at"
        )
    )

    def write_batch(batch_df: DataFrame, batch_dir: str, state: State) -> State:
        updated_keys = batch_df.select("manifest_path").distinct()
        totals = (
            _PROGRESS.read(batch_df.sparkSession, output, updated_keys)
            .unionByName(batch_df)
            .groupBy("manifest_path")
            .agg(
                F.sum("listed_files").alias("listed_files"),
                F.sum("intact_files").alias("intact_files"),
                F.max("modified_at").alias("modified_at"),
            )
        )
        with cached(totals):
            # A complete package receives no further events, so it is announced only once.
            ready = totals.filter(_is_ready()).selectExpr(
                "manifest_path", "modified_at AS ready_at"
            )
            write_table(ready, storage.join(batch_dir, "announcements"))
            return _PROGRESS.upsert(totals, output, batch_dir, state)

    return commit_each_batch(
        manifest_events.unionByName(intact_file_events), output, write_batch
    )


def _is_ready() -> Column:
    return (col("listed_files") > 0) & (col("intact_files") == col("listed_files"))


def read_readiness(spark: SparkSession, output: str) -> DataFrame:
    """Return each package's listed and intact file counts, ``ready`` flag and ``ready_at`` time."""
    status = {"ready": _is_ready(), "ready_at": when(_is_ready(), col("modified_at"))}
    return _PROGRESS.read(spark, output).withColumns(status).drop("modified_at")


def read_announcements(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per ready package, written by the micro-batch that completed it."""
    return read_appended(
        spark, output, "announcements", "manifest_path string, ready_at timestamp"
    )
