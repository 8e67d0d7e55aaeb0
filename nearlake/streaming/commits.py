"""Exactly-once streaming output to multiple tables stored as plain Parquet folders.

Spark replays a micro-batch if the query stopped before checkpointing it. Each batch is written to
a new version folder and committed with its batch ID, so replayed batches are detected and skipped,
and all tables written by a batch become visible atomically.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, desc, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from nearlake import storage
from nearlake.errors import ArtifactMismatchError
from nearlake.operators.ordering import top_k
from nearlake.runtime import cached, scratch_scope
from nearlake.sources.tables import SCAN_WRITE_OPTIONS, empty_table
from nearlake.sources.versions import VersionStore

State = Mapping[str, Any]

# Takes a cached batch, its output folder and the previous batch's state; returns the new state.
BatchWriter = Callable[[DataFrame, str, State], State]

_BUCKET_COLUMN = "key_bucket"


def _batch_versions(output: str) -> VersionStore:
    return VersionStore(storage.join(output, "batches"))


def read_committed_state(output: str) -> State:
    """Return the state of the last committed batch, or an empty state if there is none."""
    latest = _batch_versions(output).latest()
    return latest.manifest["state"] if latest else {}


def commit_each_batch(
    stream: DataFrame, output: str, write_batch: BatchWriter
) -> DataStreamWriter:
    """Return a stream writer that commits the output of `write_batch` exactly once per batch.

    The caller sets the trigger and starts the query. The checkpoint is also stored in `output`,
    so a restarted query resumes where it stopped.
    """
    versions = _batch_versions(output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest = versions.latest()
        committed_id = latest.manifest["batch-id"] if latest else -1
        if batch_id < committed_id:
            raise ArtifactMismatchError(
                f"{output} has batch {committed_id}, but its checkpoint is at batch {batch_id}"
            )
        if batch_id == committed_id:
            # Stateful operators only save their state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        folder = versions.begin()
        with scratch_scope(), cached(batch_df):
            state = write_batch(
                batch_df, folder, latest.manifest["state"] if latest else {}
            )
        versions.commit(folder, {"batch-id": batch_id, "state": state})

    checkpoint = storage.join(output, "_checkpoint")
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def _read_folders(
    spark: SparkSession, folders: Sequence[str], schema: str
) -> DataFrame:
    if not folders:
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(*folders)
    )


def read_appended(
    spark: SparkSession, output: str, name: str, schema: str
) -> DataFrame:
    """Read all rows appended to table `name` by committed batches."""
    folders = [version.path(name) for version in _batch_versions(output).newest_first()]
    return _read_folders(
        spark, [folder for folder in folders if storage.exists(folder)], schema
    )


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table where each batch writes only the changed rows.

    Reads return the latest row per key. Compaction is tiered: every `fan_in`-th batch merges the
    parts written since the last compaction, every `fan_in`-th compaction also merges the larger
    parts before them, and so on. This keeps the part count low and write amplification logarithmic.
    Each part is hash-partitioned by key into `buckets` folders, so small lookups read few of them.
    """

    name: str
    schema: str
    key: Sequence[str]
    fan_in: int = 8
    buckets: int = 16

    def read(
        self, spark: SparkSession, output: str, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, optionally filtered to `keys`."""
        parts = read_committed_state(output).get(self.name, [])
        if keys is None:
            return self._newest(self._read_parts(spark, output, parts)).drop("_part")
        (buckets,) = keys.agg(collect_set(self._bucket())).first()
        df = self._read_parts(spark, output, parts, buckets)
        matched = df.join(keys.select(*self.key), list(self.key), "left_semi")
        return self._newest(matched).drop("_part")

    def upsert(self, df: DataFrame, output: str, folder: str, state: State) -> State:
        """Write `df` to the batch's `folder` and return the updated state to commit."""
        spark = df.sparkSession
        parts = state.get(self.name, [])
        part_id, compaction_span = parts[-1]["number"] + 1 if parts else 1, 1
        while part_id % (compaction_span * self.fan_in) == 0:
            compaction_span *= self.fan_in
        retained_parts = [
            part for part in parts if part["number"] <= part_id - compaction_span
        ]

        columns = StructType.fromDDL(self.schema).names
        df = df.select(*columns, lit(part_id).cast("bigint").alias("_part"))
        if parts_to_compact := parts[len(retained_parts) :]:
            df = self._newest(
                df.unionByName(self._read_parts(spark, output, parts_to_compact))
            )
        path = storage.join(folder, self.name)
        bucketed = df.withColumn(_BUCKET_COLUMN, self._bucket()).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed.write.options(**SCAN_WRITE_OPTIONS).parquet(
            path, partitionBy=_BUCKET_COLUMN
        )
        partition_names = [
            name for name in storage.entries(path) if not storage.is_hidden(name)
        ]
        buckets = [int(name.rpartition("=")[2]) for name in partition_names]
        new_part = {
            "number": part_id,
            "path": storage.relative(path, output),
            "buckets": buckets,
        }
        return {**state, self.name: [*retained_parts, new_part]}

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.key), lit(self.buckets))

    def _read_parts(
        self,
        spark: SparkSession,
        output: str,
        parts: Sequence[State],
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        folders = [
            storage.join(output, part["path"], f"{_BUCKET_COLUMN}={bucket}")
            for part in parts
            for bucket in part["buckets"]
            if buckets is None or bucket in buckets
        ]
        return _read_folders(spark, folders, f"{self.schema}, _part bigint")

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_k(df, 1, self.key, [desc("_part")], "_age").drop("_age")
