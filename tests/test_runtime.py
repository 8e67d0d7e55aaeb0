from pathlib import Path
from types import SimpleNamespace

import pytest

from nearlake import runtime, storage
from nearlake.errors import (
    InvalidOptionError,
    OutputExistsError,
    BroadcastTooLargeError,
)
from nearlake.sources.versions import VersionStore


def _session(master: str, checkpoint_dir: str | None):
    """Stub a SparkSession for directory resolution, since a real one cannot change its master."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={runtime.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    path = runtime.scratch_path(_session("yarn", "hdfs://names:8020/shared/"), "x")
    assert path.startswith("hdfs://names:8020/shared/x-")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(InvalidOptionError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(_session(master, None))


def test_local_session_falls_back_to_temp_dir():
    assert Path(runtime.get_shared_dir(_session("local[2]", None))).is_dir()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = runtime.materialize(spark.range(3))
    with runtime.scratch_scope():
        scoped_df = runtime.materialize(spark.range(3))
        assert scoped_df.count() == 3
    assert not any(map(storage.exists, scoped_df.inputFiles()))
    assert outer_df.count() == 3


def test_retained_checkpoint_is_cleaned_up_by_parent_scope(spark):
    shared_dir = runtime.get_shared_dir(spark)
    initial_entries = set(storage.entries(shared_dir))
    with runtime.scratch_scope():
        with runtime.scratch_scope() as retain:
            retained_df = retain(runtime.checkpoint_frame(spark.range(3)))
        assert (
            len(set(storage.entries(shared_dir)) - initial_entries) == 1
            and retained_df.count() == 3
        )
    assert set(storage.entries(shared_dir)) <= initial_entries


def test_path_without_scheme_resolves_to_default_filesystem(spark, tmp_path):
    assert runtime.qualify_path(spark, "/store/a b") == "/store/a b"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.site.link./store", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://site")
    try:
        assert runtime.qualify_path(spark, "/store/a b") == "viewfs://site/store/a b"
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert runtime.collect_bounded(spark.range(5), 5, "five").num_rows == 5
    with pytest.raises(BroadcastTooLargeError):
        runtime.collect_bounded(spark.range(6), 5, "six")


def test_repartitions_only_when_partition_count_is_low(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100, 1, parallelism)
    assert runtime.repartition_if_small(df) is df
    assert runtime.repartition_if_small(df.coalesce(1)).rdd.getNumPartitions() == min(
        parallelism, 8
    )


def test_storage_accepts_equivalent_paths_and_rejects_overwrites(folder):
    storage.write_json(f"file:{folder}/a b%20/x.json", {"b": 1, "a": "é"})
    assert list(storage.read_json(f"file://{folder}/a b%20/x.json")) == ["a", "b"]
    assert list(storage.files(f"{folder}/")) == ["a b%20/x.json"]
    with pytest.raises(OutputExistsError):
        storage.write_bytes(f"{folder}/a b%20/x.json", b"")


def test_uncommitted_version_is_not_visible_or_reused(folder):
    versions = VersionStore(folder)
    uncommitted_dir = versions.begin()
    storage.write_bytes(f"{uncommitted_dir}/part", b"half")
    assert versions.latest() is None and versions.is_unused()

    committed = versions.commit(versions.begin(), {"n": 1})
    assert committed.folder != uncommitted_dir and not versions.is_unused()
    storage.write_bytes(f"{versions.begin()}/part", b"half")
    assert list(versions.newest_first()) == [committed]
