"""Incremental indexing and root centroid updates for a stream of vectors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from nearlake import storage
from nearlake.functions.batches import to_lists, to_matrix
from nearlake.functions.geometry import normalize_rows
from nearlake.layout import POSTINGS_FOLDER, QUARANTINE
from nearlake.models.centres import Centres
from nearlake.models.codebook import Codebook, collect_roots
from nearlake.operators.assignment import posting
from nearlake.operators.clustering import as_points, compute_cluster_stats
from nearlake.plans.indexing import screened
from nearlake.sources.index import (
    Index,
    key_fields,
    open_index,
    write_codebook,
    write_manifest,
)
from nearlake.sources.postings import PostingFiles, write_postings
from nearlake.streaming.commits import State, commit_each_batch, read_committed_state

_EMPTY_MANIFEST = "manifest-v000000.json"
_INITIAL_CENTROIDS_FILE = "starting-centres.parquet"
_CENTROIDS_SCHEMA = (
    "root_id bigint, total array<double>, centroid array<double>, absorbed bigint"
)


def index_vectors(
    vectors: DataFrame,
    codebook: Codebook,
    output: str,
    *,
    key: Sequence[str] = ("doc_id",),
    column: str = "embedding",
) -> DataStreamWriter:
    """Append a stream of vectors to the index in `output`.

    The index can be opened at any time with `open_current_index`. Each micro-batch writes new
    posting files and a manifest that lists them after the existing ones. Published files are
    immutable, so every earlier manifest remains a valid snapshot. Use `compact_segments` to
    compact the many small files into an index with a few large ones.
    """
    spark = vectors.sparkSession
    fields = key_fields(vectors, key)
    dimension = codebook.dimension
    if not storage.exists(initial_path := storage.join(output, _EMPTY_MANIFEST)):
        no_files = PostingFiles([], np.zeros(codebook.nlist, np.int64))
        write_manifest(
            initial_path, dimension, fields, write_codebook(codebook, output), no_files
        )
    open_current_index(spark, output).require_codebook(codebook)

    def encode(vector: Column) -> Column:
        return posting(codebook, vector)

    def write_batch(batch_df: DataFrame, batch_dir: str, state: State) -> State:
        previous_path = storage.join(output, state.get("manifest", _EMPTY_MANIFEST))
        previous = Index(spark, previous_path, storage.read_json(previous_path))
        postings_dir = storage.join(
            storage.relative(batch_dir, output), POSTINGS_FOLDER
        )
        quarantine_dir = storage.join(batch_dir, QUARANTINE)
        with screened(
            batch_df, key, column, dimension, encode, quarantine_dir
        ) as encoded:
            postings = encoded.select(*key, "_value.*")
            new_files = write_postings(
                postings, output, codebook, key, name=postings_dir
            )
        manifest_name = f"manifest-{batch_dir.rpartition('/')[2]}.json"
        hierarchy = previous.manifest["hierarchy"]
        all_files = previous.posting_files + new_files
        write_manifest(
            storage.join(output, manifest_name), dimension, fields, hierarchy, all_files
        )
        return {"manifest": manifest_name}

    return commit_each_batch(vectors.select(*key, column), output, write_batch)


def open_current_index(spark: SparkSession, output: str) -> Index:
    """Open the index written by `index_vectors` as of its last committed micro-batch."""
    manifest_name = read_committed_state(output).get("manifest", _EMPTY_MANIFEST)
    return open_index(spark, storage.join(output, manifest_name))


def update_centroids(
    vectors: DataFrame, roots: DataFrame, output: str, *, column: str = "embedding"
) -> DataStreamWriter:
    """Run sequential k-means, adding each vector to the running sum of its nearest root centroid.

    Each micro-batch is scanned once and aggregated by root within each task. Only the running
    totals are carried over between micro-batches.
    """

    def write_centroids(
        path: str, root_ids: pa.Array, totals: np.ndarray, counts: np.ndarray
    ) -> None:
        columns = [root_ids, to_lists(totals), to_lists(normalize_rows(totals)), counts]
        storage.write_parquet(
            path, pa.table(columns, ["root_id", "total", "centroid", "absorbed"])
        )

    root_ids, initial_centroids = collect_roots(roots)
    if not storage.exists(
        initial_path := storage.join(output, _INITIAL_CENTROIDS_FILE)
    ):
        write_centroids(
            initial_path,
            root_ids,
            initial_centroids,
            np.zeros(len(initial_centroids), np.int64),
        )

    def write_batch(batch_df: DataFrame, batch_dir: str, state: State) -> State:
        previous = storage.read_parquet(
            storage.join(output, state.get("centres", _INITIAL_CENTROIDS_FILE))
        )
        totals = to_matrix(previous["total"])
        counts = previous["absorbed"].to_numpy()
        stats = compute_cluster_stats(
            batch_df, [Centres.of_one_group(totals)], totals.shape[1]
        )
        path = storage.join(batch_dir, "centres.parquet")
        write_centroids(
            path, previous["root_id"], totals + stats.totals, counts + stats.members
        )
        return {"centres": storage.relative(path, output)}

    return commit_each_batch(
        as_points(vectors, column, initial_centroids.shape[1]), output, write_batch
    )


def read_current_centroids(spark: SparkSession, output: str) -> DataFrame:
    """Read the root centroids from the last committed micro-batch of `update_centroids`."""
    relative_path = read_committed_state(output).get("centres", _INITIAL_CENTROIDS_FILE)
    return spark.read.schema(_CENTROIDS_SCHEMA).parquet(
        storage.join(output, relative_path)
    )
