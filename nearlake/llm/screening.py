"""First stage of the Jaccard join: count segment signatures and prune documents that cannot match.

Similar sets must share a known minimum number of segments. Most documents do not, and are pruned
after two narrow passes over the texts and one shuffle of packed signatures.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, explode
from pyspark.sql.types import StructType

from nearlake.functions.batches import map_batches, group_indices_by_value, to_struct
from nearlake.llm.segments import SignatureScheme, shingle_sets
from nearlake.llm.texts import (
    bounded_slices,
    to_hash_lists,
    run_lengths,
    run_starts,
    apply_sliced_udf,
)
from nearlake.runtime import materialize, broadcast_model

# A set's 128-bit digest. The first half alone serves as the set id when counting signatures.
DIGEST_COLUMNS = ["owner", "check"]

_PROFILE_SCHEMA = (
    "size bigint, owner bigint, check bigint, segments int, must_share array<int>, "
    "common array<bigint>"
)
_BUCKET_ENTRIES = 1 << 20
_COMMON_IN_SLICE = 3
_LONG_LIST = 256
_MAX_HEAVY_HITTERS = 1 << 20


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64).reshape(
        -1, 2
    )


def _signature_entries(
    sets: list[np.ndarray], scheme: SignatureScheme
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a slice's distinct sets, and the set id for each signature."""
    set_ids, first_indices = np.unique(_digests(sets)[:, 0], return_index=True)
    signatures = [scheme.signatures(sets[i]) for i in first_indices]
    return np.concatenate(signatures), np.repeat(
        set_ids, [len(sigs) for sigs in signatures]
    )


def profile(texts: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, `DIGEST_COLUMNS` and screening statistics.

    The first row of each slice lists that slice's frequent signatures in ``common``.
    """

    def profile_sets(values):
        sets = shingle_sets(values, scheme.words)
        sizes, (set_ids, checksums) = [len(shingles) for shingles in sets], _digests(
            sets
        ).T.copy()
        signatures = np.sort(_signature_entries(sets, scheme)[0])
        common = signatures[run_lengths(signatures) >= _COMMON_IN_SLICE]
        segment_counts = [
            sum(band.segments for band in scheme.visits(size)) for size in sizes
        ]
        return to_struct(
            size=pa.array(sizes),
            owner=set_ids,
            check=checksums,
            segments=pa.array(segment_counts, pa.int32()),
            must_share=pa.array(map(scheme.must_share, sizes), pa.list_(pa.int32())),
            common=to_hash_lists([common] + [common[:0]] * (len(sets) - 1)),
        )

    other_cols = [name for name in texts.columns if name != "text"]
    profiled = texts.withColumn(
        "profile", apply_sliced_udf(profile_sets, _PROFILE_SCHEMA, "text")
    )
    return materialize(profiled.select(*other_cols, "profile.*"))


class _HeavyHitters:
    """The most frequent signatures, with a lower bound on the length of each posting list.

    These posting lists are never collected into a single task.
    """

    def __init__(self, profiles: DataFrame):
        common = profiles.select(explode("common").alias("signature"))
        frequent = materialize(
            common.groupBy("signature").count().where(col("count") >= _LONG_LIST)
        )
        if frequent.count() > _MAX_HEAVY_HITTERS:
            frequent = frequent.orderBy(desc("count")).limit(_MAX_HEAVY_HITTERS)
        signatures, lengths = (
            column.to_numpy() for column in frequent.toArrow().columns
        )
        self.signatures = pd.Index(signatures)
        self.lengths = np.append(lengths, 0)

    def length(self, signatures: np.ndarray) -> np.ndarray:
        return self.lengths[self.signatures.get_indexer(signatures)]


def _shared_signatures(
    texts: DataFrame, profiles: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Return ``owner``, ``signature`` and ``count`` for every signature shared by multiple sets."""
    (total_segments,) = profiles.agg(F.sum("segments")).first()
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, math.ceil((total_segments or 0) / _BUCKET_ENTRIES))
    heavy_hitters = broadcast_model(_HeavyHitters(profiles))
    # Pack entries for the shuffle: store each set id once, with the offset of its first signature.
    schema = StructType.fromDDL(
        "bucket bigint, signatures binary, owners binary, firsts binary"
    )

    def pack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in (
            part for batch in batches for part in bounded_slices(batch["text"])
        ):
            signatures, set_ids = _signature_entries(
                shingle_sets(values, scheme.words), scheme
            )
            signatures = signatures.view(np.int64)
            bucket_ids = np.where(
                heavy_hitters.value.length(signatures) > 0, set_ids, signatures >> 1
            )
            bucket_ids = (bucket_ids % num_buckets).astype(
                np.min_scalar_type(num_buckets)
            )
            rows = []
            for bucket, indices in group_indices_by_value(bucket_ids):
                offsets = np.flatnonzero(run_starts(set_ids[indices]))
                packed = (
                    signatures[indices],
                    set_ids[indices[offsets]],
                    offsets.astype(np.int32),
                )
                rows.append([bucket, *(array.tobytes() for array in packed)])
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema.names)

    def count_signatures(table: pa.Table) -> pa.Table:
        signatures, set_ids = [], []
        for row in table.to_pylist():
            signatures.append(np.frombuffer(row["signatures"], np.int64))
            counts = np.diff(
                np.frombuffer(row["firsts"], np.int32), append=len(signatures[-1])
            )
            set_ids.append(np.repeat(np.frombuffer(row["owners"], np.int64), counts))
        entries = pd.DataFrame(
            {"owner": np.hstack(set_ids), "signature": np.hstack(signatures)}
        )
        entries["count"] = heavy_hitters.value.length(entries["signature"])
        entries = entries[
            entries["signature"].duplicated(keep=False) | (entries["count"] > 0)
        ]
        entries = entries.drop_duplicates()
        local_counts = entries.groupby("signature")["owner"].transform("size")
        entries = entries.assign(count=np.maximum(entries["count"], local_counts))
        return pa.Table.from_pandas(entries[entries["count"] > 1], preserve_index=False)

    by_bucket = map_batches(texts.select("text"), pack_by_bucket, schema).groupBy(
        "bucket"
    )
    return by_bucket.applyInArrow(
        count_signatures, "owner bigint, signature bigint, count bigint"
    )


def screen_candidates(
    texts: DataFrame,
    profiles: DataFrame,
    distinct_sets: DataFrame,
    scheme: SignatureScheme,
) -> DataFrame:
    """Return the `distinct_sets` that may match another set, with their ``shared`` signatures.

    ``counts`` holds the number of sets that have each shared signature.
    """
    shared_by_set = (
        _shared_signatures(texts, profiles, scheme)
        .repartition("owner")
        .groupBy("owner")
        .agg(
            collect_list("signature").alias("shared"),
            collect_list("count").alias("counts"),
            F.sum(col("signature").bitwiseAND(1)).alias("odd"),
        )
    )
    min_shared = col("must_share")
    odd_count = col("odd")
    is_candidate = (F.size("shared") - odd_count >= min_shared[0]) | (
        odd_count >= min_shared[1]
    )
    return distinct_sets.join(shared_by_set, "owner").where(is_candidate).drop("odd")
