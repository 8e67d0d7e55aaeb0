"""Exact substring deduplication: remove every passage of a given length that repeats in a corpus.

A suffix array of the whole corpus does not fit on one machine, so the corpus is first partitioned
into independent subproblems:

1. Each passage has an *anchor* (minimizer): its substring of a fixed shorter length with the
   smallest hash. Equal passages have equal anchors, so a passage with a unique anchor is unique.
2. Each anchor is assigned a *home*: a grouping key derived from one fixed block of text that
   contains it. Passages are grouped by home, adjacent ones are merged into *chunks* (identified by
   the ``piece`` column), and identical chunks are deduplicated and counted.
3. Tasks merge the Burrows-Wheeler transforms of each group's chunks (see `nearlake.llm.bwt`) and
   derive the repeated spans from the longest common prefixes.

A group too large for one task is split into *buckets* (the ``lot`` column). Each bucket passes one
occurrence of each passage to another round with longer anchors, which trim more of the differing
context around frequently repeated text. In the final round the anchor is the passage itself, so a
group contains only substrings of its own block. Hashes are used only for partitioning; repeats are
determined by comparing bytes.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from nearlake.errors import InvalidOptionError, require_positive
from nearlake.functions.batches import (
    map_batches,
    lengths_to_offsets,
    to_lists,
    to_struct,
)
from nearlake.llm import bwt
from nearlake.llm.texts import (
    bounded_runs,
    unused_column_names,
    row_key,
    run_starts,
    apply_sliced_udf,
    utf8_bytes,
)
from nearlake.operators.joins import lookup_join
from nearlake.runtime import materialize, scratch_scope

MAX_LENGTH = 1 << 16

_TEXT_KEY_COLUMNS = ["row", "variant"]
_CHUNK_KEY_COLUMNS = ["home", "piece"]
_MAX_RUN_BYTES = 1 << 14
_HASH_BATCH_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 18) - 1)
_MERGE_BATCH_SIZE = 1 << 16
_TASK_BYTES = 8 << 20
_SHARDS = 4


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. Combined halves may overlap."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:])
        window_size = window_size + step
    return values


def _hash_halves(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left >> 29
    mixed ^= left
    mixed *= 0xBF58476D1CE4E5B9
    mixed += right
    return mixed


def _anchor_runs(contents: pa.Array, length: int, anchor_length: int) -> pa.Array:
    """Return, for each text, the runs of positions whose passages share an ``anchor``.

    ``uses`` counts the anchor's occurrences in the run. Runs are split every `_MAX_RUN_BYTES` to
    bound the chunk size.
    """
    offsets = lengths_to_offsets(pc.binary_length(contents).to_numpy())
    buffer = np.frombuffer(b"".join(contents.to_pylist()), np.uint8)
    last_starts = offsets[1:] - length
    block_starts = (
        np.arange(a, b + 1, _MAX_RUN_BYTES) for a, b in zip(offsets, last_starts)
    )
    bounds = np.concatenate([offsets, last_starts + 1, *block_starts])

    runs = [np.empty((5, 0), np.int64)]
    for base in range(0, len(buffer) - length + 1, _HASH_BATCH_SIZE):
        window = buffer[base : base + _HASH_BATCH_SIZE + length - 1].astype(np.uint64)
        hashes = _sliding_reduce(window, anchor_length, _hash_halves)
        indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_reduce(
            indexed_hashes, length - anchor_length + 1, np.minimum
        )

        is_boundary = np.zeros(len(minimizers), bool)
        is_boundary[
            bounds[(bounds >= base) & (bounds < base + len(minimizers))] - base
        ] = True
        change_points = np.flatnonzero(run_starts(minimizers) | is_boundary)
        anchors = hashes[minimizers[change_points] & _POSITION_MASK].view(np.int64)
        run_indices = np.flatnonzero(run_starts(anchors) | is_boundary[change_points])
        starts = base + change_points[run_indices]
        ends = np.append(starts[1:], base + len(minimizers))
        rows = np.searchsorted(offsets, starts, "right") - 1
        occurrences = np.diff(run_indices, append=len(change_points))
        batch_runs = np.stack(
            [
                rows,
                anchors[run_indices],
                starts - offsets[rows],
                ends - offsets[rows],
                occurrences,
            ]
        )
        runs.append(batch_runs[:, starts <= last_starts[rows]])

    rows, anchor, *other_fields = np.hstack(runs)
    start, end, occurrences = np.array(other_fields, np.int32)
    fields = to_struct(anchor=anchor, start=start, end=end, uses=occurrences)
    return to_lists(fields, np.bincount(rows, minlength=len(contents)))


def _merge_spans(spans: DataFrame, *group_keys: str) -> DataFrame:
    """Merge each group's overlapping or adjacent ``start``/``end`` rows into a ``spans`` array."""
    starts, ends = col("starts"), col("ends")
    new_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    new_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    merged = zip_with(
        new_starts, new_ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
    bounds = (
        sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end")
    )
    return (
        spans.groupBy(*group_keys)
        .agg(*bounds)
        .select(*group_keys, merged.alias("spans"))
    )


def _slice_content(content: Column, start: Column, end: Column) -> Column:
    return substring(content, start + 1, end - start)


def _candidate_chunks(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return the chunks of `texts` that may contain a repeat: ``home``, ``offset``, ``content``.

    Chunks may overlap, but no passage is fully contained in two of them, as it would then be
    reported as a duplicate of itself.
    """

    def find_anchors(contents):
        return _anchor_runs(contents, length, anchor_length)

    run_type = "array<struct<anchor: bigint, start: int, end: int, uses: int>>"
    with scratch_scope() as keep:
        run_cols = inline(
            apply_sliced_udf(find_anchors, run_type, "content", 8 * _HASH_BATCH_SIZE)
        )
        runs = materialize(texts.select(*_TEXT_KEY_COLUMNS, run_cols))
        runs = runs.withColumn("stretch", floor(col("start") / _MAX_RUN_BYTES))
        anchor_homes = runs.groupBy("anchor").agg(
            F.min(xxhash64(*_TEXT_KEY_COLUMNS, "stretch")).alias("home"),
            F.sum("uses").alias("total"),
        )
        candidates = lookup_join(
            runs, materialize(anchor_homes.filter(col("total") > 1)), ["anchor"]
        )
        spans = _merge_spans(
            candidates.repartition(*_TEXT_KEY_COLUMNS),
            *_TEXT_KEY_COLUMNS,
            "stretch",
            "home",
        )
        # Aggregate to one row per text so the join does not copy a long text once per span.
        span = struct("home", "start", "end")
        by_text = spans.select(*_TEXT_KEY_COLUMNS, "home", inline("spans")).groupBy(
            *_TEXT_KEY_COLUMNS
        )
        text_spans = keep(by_text.agg(collect_list(span).alias("parts")))

    def extract_chunk(span: Column) -> Column:
        content = _slice_content(
            col("content"), span["start"], span["end"] + length - 1
        ).alias("content")
        return struct(
            span["home"].alias("home"), span["start"].alias("offset"), content
        )

    chunks = lookup_join(text_spans, texts, _TEXT_KEY_COLUMNS).select(
        *_TEXT_KEY_COLUMNS, inline(transform("parts", extract_chunk))
    )
    return chunks.withColumn("piece", xxhash64("content"))


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch chunks sorted by ``lot`` so that no bucket is split across batches."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        starts = np.flatnonzero(run_starts(table["lot"].to_numpy()))
        sizes = np.diff(
            lengths_to_offsets(pc.binary_length(table["content"]).to_numpy())[starts]
        )
        for buckets in bounded_runs(sizes, _MERGE_BATCH_SIZE):
            yield table[starts[buckets.start] : starts[buckets.stop]]
        pending = table[starts[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_repeats_in_buckets(
    chunks: DataFrame, total_bytes: int, length: int
) -> DataFrame:
    """Return the spans of deduplicated `chunks` that repeat within a bucket, with null ``content``.

    A ``partial`` bucket also emits one occurrence of each passage, with its content.
    """

    def merge_transforms(batches):
        for table in _rebatch_by_bucket(batches):
            contents = table["content"].to_pylist()
            num_shards = max(
                _SHARDS, 4 * sum(map(len, contents)) // bwt.MAX_SHARD_SYMBOLS
            )
            passages = bwt.find_passages(
                contents, table["copies"].to_numpy(), length, num_shards
            )
            forwarded = passages.distinct[
                :, table["partial"].to_numpy()[passages.distinct[0]]
            ]
            rows, starts, ends = np.hstack([passages.repeated, forwarded])
            substrings = [None] * passages.repeated.shape[1] + [
                contents[i][a:b] for i, a, b in forwarded.T
            ]
            spans = {
                "start": starts,
                "end": ends,
                "content": pa.array(substrings, pa.binary()),
            }
            yield pa.record_batch(
                {name: table[name].to_numpy()[rows] for name in _CHUNK_KEY_COLUMNS}
                | spans
            )

    parallelism = chunks.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_bytes / _TASK_BYTES))
    partitioned = chunks.repartition(num_partitions, "lot").sortWithinPartitions(
        "lot", F.length("content")
    )
    schema = "home bigint, piece bigint, start int, end int, content binary"
    return materialize(map_batches(partitioned, merge_transforms, schema))


def _to_parent_spans(
    chunks: DataFrame, spans: DataFrame, chunk_keys: list[str], parent_keys: list[str]
) -> DataFrame:
    """Convert chunk-relative `spans` to parent positions by adding each chunk's ``offset``."""
    joined = lookup_join(
        chunks.select(*parent_keys, *chunk_keys, "offset"),
        materialize(_merge_spans(spans, *chunk_keys)),
        chunk_keys,
    )
    shifted = ((col("offset") + col(name)).alias(name) for name in ("start", "end"))
    return joined.select(*parent_keys, "offset", inline("spans")).select(
        *parent_keys, *shifted
    )


def _repeated_spans(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], home_bytes: int
) -> DataFrame:
    """Return possibly overlapping ``start``/``end`` rows that cover the repeats in `texts`."""
    anchor_length, *remaining_lengths = anchor_lengths
    chunks = materialize(_candidate_chunks(texts, length, anchor_length))
    distinct_chunks = materialize(
        chunks.groupBy(*_CHUNK_KEY_COLUMNS, "content").agg(count("*").alias("copies"))
    )
    group_sizes = distinct_chunks.groupBy("home").agg(
        F.sum(F.length("content")).alias("bytes")
    )
    total_bytes, max_bytes = (
        group_sizes.agg(F.sum("bytes"), F.max("bytes")).fillna(0).first()
    )
    if max_bytes <= home_bytes or not remaining_lengths:
        buckets = distinct_chunks.withColumns(
            {"lot": col("home"), "partial": lit(False)}
        )
        return _to_parent_spans(
            chunks,
            _find_repeats_in_buckets(buckets, total_bytes, length),
            _CHUNK_KEY_COLUMNS,
            _TEXT_KEY_COLUMNS,
        )

    oversized_groups = materialize(group_sizes.filter(col("bytes") > home_bytes))
    salted_key = xxhash64("home", pmod("piece", ceil(col("bytes") / home_bytes)))
    buckets = distinct_chunks.join(oversized_groups, "home", "left")
    bucket_spans = _find_repeats_in_buckets(
        buckets.withColumns({"lot": salted_key, "partial": isnotnull("bytes")}),
        total_bytes,
        length,
    )
    forwarded = bucket_spans.filter(isnotnull("content")).withColumns(
        {
            "row": xxhash64("home", "start"),
            "variant": col("piece"),
            "offset": col("start"),
        }
    )
    cross_bucket = _repeated_spans(
        forwarded.select(*_TEXT_KEY_COLUMNS, "content"),
        length,
        remaining_lengths,
        home_bytes,
    )
    within_bucket = bucket_spans.filter(isnull("content")).drop("content")
    spans = within_bucket.union(
        _to_parent_spans(forwarded, cross_bucket, _TEXT_KEY_COLUMNS, _CHUNK_KEY_COLUMNS)
    )
    return _to_parent_spans(chunks, spans, _CHUNK_KEY_COLUMNS, _TEXT_KEY_COLUMNS)


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(content))
    # String concatenation preserves bytes, even where a span boundary splits a UTF-8 character.
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: _slice_content(content, start, end).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    key: str = "doc_id",
    text: str = "text",
    *,
    home_bytes: int = 1 << 20,
) -> DataFrame:
    """Add or replace ``repeats`` (maximal repeated byte spans) and ``kept`` (all other bytes).

    A byte is repeated if it lies in a `length`-byte window that also occurs at another position in
    the same or any other text. All occurrences are removed, so identical texts and duplicate rows
    become empty unless they are shorter than `length`. Matches never cross text boundaries. Null
    text is treated as empty, `key` may be null or non-unique, and empty input gives empty output.
    ``kept`` is binary because a span boundary may split a UTF-8 character.

    Chunk groups larger than `home_bytes` are split further, which does not affect the result.
    """
    require_positive(length=length, home_bytes=home_bytes)
    if length > MAX_LENGTH:
        raise InvalidOptionError(f"length must be at most {MAX_LENGTH}, got {length}")
    *key_cols, content_col, spans_col = unused_column_names(
        docs, *_TEXT_KEY_COLUMNS, "content", "spans"
    )
    keyed = docs.withColumns(row_key(key_cols, key, text))
    texts = keyed.select(*key_cols, utf8_bytes(text)).toDF(
        *_TEXT_KEY_COLUMNS, "content"
    )
    anchor_lengths = sorted(
        {math.ceil(length * fraction) for fraction in (1 / 3, 15 / 16, 1)}
    )
    with scratch_scope() as keep:
        eligible_texts = texts.filter(F.length("content") >= length)
        repeated_spans = keep(
            _merge_spans(
                _repeated_spans(eligible_texts, length, anchor_lengths, home_bytes),
                *_TEXT_KEY_COLUMNS,
            )
        )

    joined = keyed.join(
        repeated_spans.toDF(*key_cols, spans_col), key_cols, "left"
    ).withColumns(
        {spans_col: coalesce(spans_col, array()), content_col: utf8_bytes(text)}
    )
    output_cols = {
        "repeats": col(spans_col),
        "kept": _remove_spans(col(content_col), col(spans_col)),
    }
    return joined.withColumns(output_cols).drop(*key_cols, content_col, spans_col)
