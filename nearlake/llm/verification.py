"""Second stage of the Jaccard join: probe the index and verify the candidates exactly.

Candidate pairs are never materialized as rows, since their number is quadratic in the size of a
near-duplicate cluster. Sets that share posting lists are grouped, and groups are split into
size-bounded blocks. Only blocks whose groups share a posting list are paired in a task, which
compares their sets as bitsets.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_and,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from nearlake.functions.batches import map_batches
from nearlake.llm.segments import SignatureScheme
from nearlake.llm.texts import to_hash_lists, from_hash_lists, apply_sliced_udf
from nearlake.operators.joins import lookup_join
from nearlake.runtime import materialize

BLOCK_SHINGLES = 1 << 17

# Fixed overhead per set, in shingles, so that the number of sets in a block is also bounded.
_SET_OVERHEAD = 128
_FILTER_WORDS = 1 << 19


def _build_probe_bloom_filter(sets: DataFrame) -> np.ndarray:
    """Build a fixed-size Bloom filter of all probes. Saturation only adds unused index entries."""
    key = col("key")
    bitmask = expr(
        "shiftleft(1L, int(key >> 8 & 63)) | shiftleft(1L, int(key >> 14 & 63))"
    )
    word_idx = shiftright(key, 20).bitwiseAND(_FILTER_WORDS - 1)
    probe_keys = sets.select(explode("probes").alias("key"))
    nonzero_words = probe_keys.groupBy(word_idx).agg(bit_or(bitmask)).toArrow()
    bloom_filter = np.zeros(_FILTER_WORDS, np.int64)
    bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _apply_bloom_filter(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bitmasks = (1 << (keys >> 8 & 63)) | (1 << (keys >> 14 & 63))
    return keys[(bloom_filter[(keys >> 20) % _FILTER_WORDS] & bitmasks) == bitmasks]


def find_key_matches(sets: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return index entries and probes (``asks``) for each ``key`` with both and at least two sets.

    Each row has its ``set_id`` and the ``pivot``, the set with the lowest ``rank`` for that key.
    """
    bloom_broadcast = sets.sparkSession.sparkContext.broadcast(
        _build_probe_bloom_filter(sets)
    )

    def index_segments(shingle_lists):
        keys_per_set = map(scheme.index_keys, from_hash_lists(shingle_lists))
        return to_hash_lists(
            [_apply_bloom_filter(bloom_broadcast.value, keys) for keys in keys_per_set]
        )

    index_keys = apply_sliced_udf(index_segments, "array<bigint>", "shingles")
    entries = sets.select(
        "set_id", "rank", "probes", index_keys.alias("indexed")
    ).select(
        "set_id",
        "rank",
        F.size("probes").alias("asked"),
        posexplode(concat("probes", "indexed")).alias("place", "key"),
    )
    is_probe = (col("place") < col("asked")).alias("asks")
    entries = materialize(entries.select("key", "set_id", "rank", is_probe))
    has_multiple_sets = F.min("set_id") < F.max("set_id")
    key_stats = entries.groupBy("key").agg(
        min_by("set_id", "rank").alias("pivot"),
        F.min("rank").alias("pivot_rank"),
        (has_multiple_sets & bool_or("asks") & ~bool_and("asks")).alias("meet"),
    )
    return entries.drop("rank").join(key_stats.where("meet").drop("meet"), "key")


def _to_bitsets(rows: list[np.ndarray], vocabulary: np.ndarray) -> np.ndarray:
    """Encode each row as a bitset over the distinct `vocabulary` values, in 64-bit words."""
    bit_idx = pd.Index(vocabulary).get_indexer(np.concatenate(rows))
    row_idx = np.repeat(np.arange(len(rows)), [len(row) for row in rows])[bit_idx >= 0]
    bit_idx = bit_idx[bit_idx >= 0].astype(np.uint64)
    bitsets = np.zeros((len(rows), len(vocabulary) // 64 + 1), np.uint64)
    np.bitwise_or.at(bitsets, (row_idx, bit_idx >> 6), 1 << (bit_idx & 63))
    return bitsets


def _find_similar_pairs(
    members: pa.StructArray, scheme: SignatureScheme, spanning: bool
) -> Iterator[tuple]:
    """Yield label pairs of similar sets. If `spanning`, yield only enough to keep connectivity."""
    original_labels = members.field("label").to_numpy()
    labels = original_labels.copy()
    sets = from_hash_lists(members.field("shingles"))
    probes = from_hash_lists(members.field("probes"))
    sizes = np.array([len(shingles) for shingles in sets])
    probe_keys = pd.unique(np.concatenate(probes))
    shingles = pd.Index(np.concatenate(sets))
    probe_bits = _to_bitsets(probes, probe_keys)
    index_bits = _to_bitsets(list(map(scheme.index_keys, sets)), probe_keys)
    shingle_bits = _to_bitsets(sets, shingles[shingles.duplicated()].unique())

    for i, size in enumerate(sizes):
        candidates = np.flatnonzero((sizes <= size) & (labels != labels[i]))
        word_idx = np.flatnonzero(probe_bits[i])
        candidates = candidates[
            (index_bits[candidates[:, None], word_idx] & probe_bits[i, word_idx]).any(
                axis=1
            )
        ]
        word_idx = np.flatnonzero(shingle_bits[i])
        intersections = (
            shingle_bits[candidates[:, None], word_idx] & shingle_bits[i, word_idx]
        )
        overlaps = np.bitwise_count(intersections).sum(axis=1, dtype=np.int64)
        similar = candidates[scheme.are_similar(overlaps, size, sizes[candidates])]
        if not spanning:
            yield from ((labels[i], other_label) for other_label in labels[similar])
        elif len(similar):
            labels_to_merge = labels[np.append(similar, i)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    if spanning:
        yield from {
            (new, old) for new, old in zip(labels, original_labels) if new != old
        }


def _candidate_group_pairs(key_matches: DataFrame, members: DataFrame) -> DataFrame:
    """Return group pairs where a probe matches an index entry, unless already connected."""
    label_ranges = (
        key_matches.join(members.select("set_id", "group", "label"), "set_id")
        .groupBy("key", "asks", "group")
        .agg(F.min("label").alias("lowest"), F.max("label").alias("highest"))
    )
    label_ranges = materialize(label_ranges)
    probe_df = label_ranges.where("asks").alias("a")
    index_df = label_ranges.where("not asks").alias("b")
    labels_differ = least("a.lowest", "b.lowest") < greatest("a.highest", "b.highest")
    pairs = probe_df.join(index_df, "key").where(labels_differ)
    group_cols = least("a.group", "b.group"), greatest("a.group", "b.group")
    return materialize(pairs.select(*group_cols).toDF("group_a", "group_b").distinct())


def _blocks(sets: DataFrame, members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Hash-partition each group in `block_counts`, with one row of ``members`` per ``block``."""
    block_id = pmod(xxhash64("set_id"), "blocks")
    bucketed_df = materialize(
        members.join(block_counts, "group").withColumn("block", block_id)
    )
    enriched_df = lookup_join(
        bucketed_df, sets.select("set_id", "shingles", "probes"), ["set_id"]
    )
    members_agg = collect_list(struct("label", "shingles", "probes")).alias("members")
    return materialize(enriched_df.groupBy("group", "block").agg(members_agg))


def _assign_tiles(pairs: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Assign a ``tile`` to each block pair of the paired groups, with one row per tile and block."""
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    block_keys = []
    for group_col, block_col in (("group_a", "block_a"), ("group_b", "block_b")):
        pairs = pairs.join(block_counts.toDF(group_col, "blocks"), group_col)
        pairs = pairs.withColumn(block_col, block_ids).drop("blocks")
        block_keys.append(
            struct(col(group_col).alias("group"), col(block_col).alias("block"))
        )
    tile_id = xxhash64(*block_keys).alias("tile")
    blocks = array_distinct(array(*block_keys))
    return materialize(
        pairs.where(block_keys[0] <= block_keys[1]).select(tile_id, inline(blocks))
    )


def verified_links(
    sets: DataFrame,
    key_matches: DataFrame,
    members: DataFrame,
    scheme: SignatureScheme,
    spanning: bool,
    block_shingles: int,
) -> DataFrame:
    """Return edges (``a``, ``b``) between the labels of similar sets.

    `members` provides the ``size``, ``group`` and ``label`` of each set in `key_matches`. Sets with
    the same label are already connected and are not compared.
    """

    def verify_tiles(batches):
        rows = (
            row
            for batch in batches
            for row in zip(batch["tile"].to_pylist(), batch["members"])
        )
        for _, tile_rows in itertools.groupby(rows, key=lambda row: row[0]):
            tile_members = pa.concat_arrays([block.values for _, block in tile_rows])
            if edges := list(_find_similar_pairs(tile_members, scheme, spanning)):
                yield pa.record_batch(list(np.array(edges).T.copy()), ["a", "b"])

    pairs = _candidate_group_pairs(key_matches, members)
    candidate_groups = pairs.select(
        explode(array(*pairs.columns)).alias("group")
    ).distinct()
    num_blocks = ceil(F.sum(col("size") + _SET_OVERHEAD) / block_shingles).alias(
        "blocks"
    )
    block_counts = materialize(
        members.groupBy("group").agg(num_blocks).join(candidate_groups, "group")
    )
    tile_blocks = _assign_tiles(pairs, block_counts).join(
        _blocks(sets, members, block_counts), ["group", "block"]
    )
    partitioned_df = (
        tile_blocks.select("tile", "members")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_batches(partitioned_df, verify_tiles, "a bigint, b bigint")
