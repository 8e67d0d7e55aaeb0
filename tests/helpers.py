"""Test helpers for building input data and inspecting query plans and output files."""

from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa

from nearlake.functions.batches import to_lists


def make_vector_df(spark, matrix, key="doc_id", **extra_columns):
    """Create a DataFrame with one embedding per row of `matrix` and sequential ids from 0."""
    vectors = to_lists(np.asarray(matrix, np.float32))
    return spark.createDataFrame(
        pa.table({key: range(len(matrix)), "embedding": vectors} | extra_columns)
    )


def make_clustered_vectors(
    num_clusters: int,
    cluster_size: int,
    dimension: int = 16,
    noise: float = 0.3,
    seed: int = 0,
):
    """Generate vectors around random centroids, as float32 to match the stored precision."""
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        rng.normal(size=(num_clusters, dimension)), cluster_size, axis=0
    )
    return np.float32(centroids + noise * rng.normal(size=centroids.shape))


def values(spark, expression, rows, schema):
    """Evaluate a Column expression on `rows` and return the results in input order."""
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@contextmanager
def setting(spark, name: str, value: str):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def snapshot_files(folder) -> dict[str, tuple[int, bytes]]:
    """Return the modification time and contents of every file under `folder`, keyed by path."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path): (path.stat().st_mtime_ns, path.read_bytes()) for path in files}
