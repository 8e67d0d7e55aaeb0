"""Measure how well a stored codebook fits the current vectors, to decide when to retrain."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from nearlake.functions.batches import map_batches, slices, to_matrix, to_packed
from nearlake.functions.geometry import round_distances, row_dots, normalize_rows
from nearlake.functions.vectors import is_usable
from nearlake.models.codebook import Codebook
from nearlake.operators.assignment import assign_clusters
from nearlake.runtime import broadcast_model

# ``sums`` packs a leaf's member count, summed distance and summed unit vectors as doubles.
_SUMMARY_SCHEMA = (
    "slot bigint, nearest double, exemplar bigint, furthest double, sums binary"
)
_ROWS_PER_MERGE = 4096
_QUANTILE_ACCURACY = 1000


def cluster_health(
    vectors: DataFrame,
    codebook: Codebook,
    *,
    key: str = "doc_id",
    column: str = "embedding",
) -> DataFrame:
    """Report each leaf's load, member distances, centroid ``drift`` and exemplar (nearest member).

    Uses a single scan, with each task pre-aggregating to one row per leaf before the shuffle.
    `key` must be an integer column.
    """
    broadcast_codebook = broadcast_model(codebook)

    def to_summaries(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = normalize_rows(to_matrix(batch[column]))
        slots, distances = broadcast_codebook.value.assign(points)
        sums = to_packed(
            np.column_stack([np.ones(len(slots)), distances, points]), "<f8"
        )
        names = ["slot", "nearest", "exemplar", "furthest", "sums"]
        return pa.record_batch([slots, distances, batch[key], distances, sums], names)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_by_leaf(map(to_summaries, slices(batches, _ROWS_PER_MERGE)))

    valid_vectors = vectors.filter(is_usable(column, codebook.dimension))
    keyed_vectors = valid_vectors.select(col(key).cast("bigint"), column)
    partials = map_batches(keyed_vectors, summarize_partition, _SUMMARY_SCHEMA)
    summaries = map_batches(
        partials.repartition("slot"), _merge_by_leaf, _SUMMARY_SCHEMA
    ).toArrow()
    return vectors.sparkSession.createDataFrame(
        _build_health_report(summaries, codebook, f"exemplar_{key}")
    )


def _merge_by_leaf(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: list[pa.RecordBatch] = []
    for batch in slices(batches, _ROWS_PER_MERGE):
        sort_keys = [(name, "ascending") for name in ("slot", "nearest", "exemplar")]
        rows = pa.concat_batches([*merged, batch]).sort_by(sort_keys)
        _, group_starts = np.unique(rows["slot"].to_numpy(), return_index=True)
        exemplars = rows.select(["slot", "nearest", "exemplar"]).take(group_starts)
        max_distances = np.maximum.reduceat(rows["furthest"].to_numpy(), group_starts)
        sums = to_packed(
            np.add.reduceat(to_matrix(rows["sums"], "<f8"), group_starts), "<f8"
        )
        merged = [
            pa.record_batch(
                [*exemplars.columns, max_distances, sums], schema=batch.schema
            )
        ]
    return iter(merged)


def _build_health_report(
    summaries: pa.Table, codebook: Codebook, exemplar_column: str
) -> pa.Table:
    """Build a report row for every leaf, including empty ones, from at most one summary each."""
    slots = summaries["slot"].to_numpy()
    sums = np.zeros((codebook.nlist, 2 + codebook.dimension))
    row_indices = np.zeros(codebook.nlist, np.int64)
    if len(slots):
        sums[slots], row_indices[slots] = to_matrix(
            summaries["sums"], "<f8"
        ), np.arange(len(slots))
    members = sums[:, 0]
    distance_sums = sums[:, 1]
    vector_sums = sums[:, 2:]
    by_leaf = summaries.take(pa.array(row_indices, mask=members == 0))
    drift = round_distances(1 - row_dots(codebook.leaves, normalize_rows(vector_sums)))
    return pa.table(
        {
            "cid": codebook.cids,
            "cid_bucket": codebook.buckets,
            "members": members.astype(np.int64),
            "load_factor": members / (members.mean() or 1),
            "mean_distance": pa.array(
                distance_sums / members.clip(min=1), mask=members == 0
            ),
            "max_distance": by_leaf["furthest"],
            "drift": pa.array(drift, mask=~vector_sums.any(axis=1)),
            exemplar_column: by_leaf["exemplar"],
        }
    )


def distance_quantiles(
    vectors: DataFrame,
    codebook: Codebook,
    by: Sequence[str],
    percents: Sequence[int] = (50, 90, 99),
    column: str = "embedding",
) -> DataFrame:
    """Compute approximate percentiles of the distance to the nearest leaf per group.

    Uses mergeable sketches with a rank error of at most 0.1% of the group size.
    """
    fractions = [percent / 100 for percent in percents]
    quantiles = percentile_approx("distance", fractions, _QUANTILE_ACCURACY)
    return (
        assign_clusters(vectors.select(*by, column), codebook, column)
        .groupBy(*by)
        .agg(
            count("*").alias("vectors"),
            *(quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percents)),
        )
    )
