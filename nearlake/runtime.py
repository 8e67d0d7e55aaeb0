"""Spark runtime utilities: shared scratch storage, caching and broadcasts."""

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType

from nearlake import storage
from nearlake.errors import InvalidOptionError, BroadcastTooLargeError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_TASKS_PER_SPLIT = 8
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}

_scratch_tables: ContextVar[list[str] | None] = ContextVar(
    "scratch_tables", default=None
)
_scratch_write_options: ContextVar[dict[str, str]] = ContextVar("scratch_layout")
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_broadcasts: weakref.WeakKeyDictionary[Any, tuple[SparkContext, Broadcast]] = (
    weakref.WeakKeyDictionary()
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir and configured_dir.rpartition(":")[2].strip("/") not in (
        current_dir or ""
    ):
        context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if context.master.partition("[")[0] != "local":
            raise InvalidOptionError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="nearlake-"))
    return context.getCheckpointDir()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a schemeless `path` with Spark's default file system, so `storage` uses it too."""
    context = spark.sparkContext
    jpath = context._jvm.org.apache.hadoop.fs.Path(path)
    uri = (
        jpath.getFileSystem(context._jsc.hadoopConfiguration())
        .makeQualified(jpath)
        .toString()
    )
    return path if uri.startswith("file:") else uri


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return storage.join(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def _register_scratch_path(path: str) -> str:
    if (cleanup_paths := _scratch_tables.get()) is not None:
        cleanup_paths.append(path)
    return path


def temporary_path(spark: SparkSession, prefix: str) -> str:
    """Return a `scratch_path` that is deleted when the enclosing `scratch_scope`, if any, exits."""
    return _register_scratch_path(scratch_path(spark, prefix))


def _write_and_read(frame: DataFrame, path: str, **layout: str) -> DataFrame:
    frame.write.options(**layout).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to a scratch table and read it back, to avoid recomputing an expensive result.

    The table survives executor loss and gives Spark accurate size statistics for join planning.
    """
    path = temporary_path(frame.sparkSession, "table")
    return _write_and_read(frame, path, **_scratch_write_options.get({}))


@contextmanager
def scratch_layout(layout: dict[str, str]) -> Iterator[None]:
    """Use the Parquet write options in `layout` for `materialize` calls within this block."""
    token = _scratch_write_options.set(layout)
    try:
        yield
    finally:
        _scratch_write_options.reset(token)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables and checkpoints created in this block on exit.

    Wrap work that writes its results, so a long-running application does not accumulate scratch
    data. Yields a variant of `materialize` for results that must outlive the block.
    """
    cleanup_paths: list[str] = []
    retained_paths: list[str] = []

    def materialize_and_retain(frame: DataFrame) -> DataFrame:
        retained_paths.append(scratch_path(frame.sparkSession, "table"))
        return _write_and_read(frame, retained_paths[-1])

    token = _scratch_tables.set(cleanup_paths)
    try:
        yield materialize_and_retain
    finally:
        _scratch_tables.reset(token)
        for path in retained_paths:
            _register_scratch_path(path)
        for path in cleanup_paths:
            _remove_scratch(path)


def _remove_scratch(path: str) -> None:
    if storage.exists(path):
        filesystem, fs_path = storage.resolve_filesystem(path)
        filesystem.delete_dir(fs_path)


@contextmanager
def staged(frame: DataFrame, **layout: str) -> Iterator[DataFrame]:
    """Stage `frame` in a block-scoped table, for vector data too large to cache on executors."""
    path = scratch_path(frame.sparkSession, "vectors")
    try:
        yield _write_and_read(frame, path, **_UNCOMPRESSED_OPTIONS, **layout)
    finally:
        _remove_scratch(path)


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` so its partitions and the row order within them stay stable."""
    get_shared_dir(frame.sparkSession)
    result = frame.checkpoint()
    _register_scratch_path(
        result._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return result


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for reuse across actions and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition a small stored table to parallelize expensive per-row work.

    Spark splits files by size, which leaves cores idle on a small table that is slow to process.
    Such a table is repartitioned by its first integer or string column. A large table is returned
    unchanged to avoid a shuffle.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    splits = frame.rdd.getNumPartitions()
    if splits == 0 or 2 * splits > cores:
        return frame
    keys = [
        f.name
        for f in frame.schema
        if isinstance(f.dataType, IntegralType | StringType)
    ]
    partition_cols = (f"`{name.replace('`', '``')}`" for name in keys[:1])
    return frame.repartition(min(cores, _TASKS_PER_SPLIT * splits), *partition_cols)


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect `frame` as an Arrow table, raising rather than truncating beyond `max_rows`."""
    table = frame.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise BroadcastTooLargeError(f"{description} has more than {max_rows} rows")
    return table.combine_chunks()


def ship_library() -> None:
    """Make this package importable in Python workers, once per application."""
    spark = SparkSession.active()
    package = Path(__file__).parent
    # A package imported from an archive was already distributed with --py-files.
    if spark.sparkContext in _contexts_with_library or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = scratch_path(spark, package.name) + ".zip"
    storage.write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def broadcast_model(model: Any) -> Broadcast:
    """Broadcast an immutable model, cached for its lifetime. Models validate their own size."""
    ship_library()
    context = SparkSession.active().sparkContext
    if model not in _broadcasts or _broadcasts[model][0] is not context:
        _broadcasts[model] = context, context.broadcast(model)
    return _broadcasts[model][1]
