"""Exact document self-join on the Jaccard similarity of word shingles.

Documents with identical shingle sets form an equivalence class that is processed once.
`nearlake.llm.segments` defines the candidate filter, `nearlake.llm.screening` counts its posting
lists, and `nearlake.llm.verification` verifies candidates against their full sets of 64-bit
shingle hashes.

Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer words than the
shingle size yields one shingle. A null or blank text has no shingles and matches nothing, not even
another blank text. Keys may be null or duplicated: every row is treated as a document. Texts are
never truncated, other columns are not read, and empty input produces empty results.
"""

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    floor,
    greatest,
    isnull,
    least,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
)

from nearlake.functions.batches import map_batches
from nearlake.llm.components import connected_components
from nearlake.llm.screening import DIGEST_COLUMNS, profile, screen_candidates
from nearlake.llm.segments import SignatureScheme, shingle_sets
from nearlake.llm.texts import (
    SLICE_BYTES,
    bounded_runs,
    unused_column_names,
    to_hash_lists,
    from_hash_lists,
    row_key,
    sanitize_text,
)
from nearlake.llm.verification import BLOCK_SHINGLES, find_key_matches, verified_links
from nearlake.operators.joins import lookup_join, anti_join
from nearlake.runtime import materialize, scratch_scope

_ROW_KEY_COLUMNS = ["row", "variant"]
_SETS_SCHEMA = "set_id bigint, rank bigint, size bigint, shingles array<bigint>, probes array<bigint>"


def _equivalence_classes(profiles: DataFrame) -> DataFrame:
    """Assign each distinct shingle set a ``set_id`` and a ``first`` row (smallest key, nulls last).

    A class is flagged as ``repeated`` if it has multiple rows with the same key and text.
    """
    set_columns = [*DIGEST_COLUMNS, "size", "segments", "must_share"]
    first = F.min(
        struct(isnull("key").alias("unknown"), "key", *_ROW_KEY_COLUMNS)
    ).alias("first")
    distinct_rows = (
        profiles.filter(col("size") > 0)
        .groupBy(*set_columns, "key", *_ROW_KEY_COLUMNS)
        .count()
    )
    classes = distinct_rows.groupBy(*set_columns).agg(
        first, (F.max("count") > 1).alias("repeated")
    )
    return materialize(classes.withColumn("set_id", monotonically_increasing_id()))


def _build_probe_sets(
    candidates: DataFrame, texts: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Compute shingles and probe keys for the classes that passed screening.

    Sets that share a larger fraction of their segments get a lower ``rank``, so an original
    document sorts ahead of its edited copies.
    """

    def compute_probes(batches):
        for batch in batches:
            for row_slice in bounded_runs(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                chunk = batch[row_slice]
                sets = shingle_sets(chunk["text"], scheme.words)
                shared = from_hash_lists(chunk["shared"])
                counts = from_hash_lists(chunk["counts"])
                probes = list(map(scheme.probe_keys, sets, shared, counts))
                list_columns = {
                    "shingles": to_hash_lists(sets),
                    "probes": to_hash_lists(probes),
                }
                yield pa.record_batch(
                    {n: chunk[n] for n in ("set_id", "rank", "size")} | list_columns
                )

    uniqueness = floor(127 * (1 - size("shared") / col("segments")))
    rank = shiftleft(uniqueness, 56) + shiftrightunsigned("check", 8)
    ranked = materialize(
        candidates.select(
            "set_id",
            rank.alias("rank"),
            "size",
            "shared",
            "counts",
            "repeated",
            "first.*",
        )
    )
    with_text = lookup_join(ranked.drop("key"), texts.drop("key"), _ROW_KEY_COLUMNS)
    if not ranked.filter("repeated").isEmpty():
        with_text = with_text.dropDuplicates(["set_id"])
    return map_batches(with_text, compute_probes, _SETS_SCHEMA)


@dataclass(frozen=True)
class _Candidates:
    """Intermediate DataFrames used to compute both similar pairs and connected components."""

    rows: DataFrame
    classes: DataFrame
    sets: DataFrame
    met: DataFrame

    @classmethod
    def find(
        cls, docs: DataFrame, key: str, text: str, scheme: SignatureScheme
    ) -> "_Candidates":
        texts = docs.select(
            col(key),
            sanitize_text(text),
            *row_key(_ROW_KEY_COLUMNS, key, text).values(),
        )
        texts = texts.toDF("key", "text", *_ROW_KEY_COLUMNS)
        profiles = profile(texts, scheme)
        classes = _equivalence_classes(profiles)
        with scratch_scope() as keep:
            sets = keep(
                _build_probe_sets(
                    screen_candidates(texts, profiles, classes, scheme), texts, scheme
                )
            )
            matches = keep(find_key_matches(sets, scheme))
        return cls(
            profiles.select("key", *_ROW_KEY_COLUMNS, "size", *DIGEST_COLUMNS),
            classes,
            sets,
            matches,
        )

    def by_pivot(self) -> DataFrame:
        """Return each matched set with the lowest-ranked ``pivot`` across its keys."""
        pivots = self.met.groupBy("set_id").agg(
            min_by("pivot", "pivot_rank").alias("pivot")
        )
        return materialize(pivots)

    def for_each_row(self, class_df: DataFrame) -> DataFrame:
        return lookup_join(self.rows, class_df, DIGEST_COLUMNS, "left")


def _compare_with_pivots(candidates: _Candidates, scheme: SignatureScheme) -> DataFrame:
    """Assign each set a ``group`` based on its pivot and whether it is similar to that pivot.

    Similar sets use the pivot as their ``label``, which connects most of a near-duplicate cluster
    in linear time.
    """
    shingles = candidates.sets.select("set_id", "size", "shingles")
    pivot_shingles = shingles.toDF("pivot", "pivot_size", "pivot_shingles")
    pairs = lookup_join(candidates.by_pivot(), pivot_shingles, ["pivot"]).join(
        shingles, "set_id"
    )
    overlap = size(array_intersect("shingles", "pivot_shingles")).cast("bigint")
    is_similar = scheme.are_similar(overlap, col("size"), col("pivot_size"))
    group = (2 * col("pivot") + col("linked").cast("int")).alias("group")
    label = when(col("linked"), col("pivot")).otherwise(col("set_id")).alias("label")
    return materialize(
        pairs.withColumn("linked", is_similar).select("set_id", "size", group, label)
    )


def _assign_components(
    docs: DataFrame, key: str, text: str, scheme: SignatureScheme, block_shingles: int
) -> DataFrame:
    """Annotate each row with the ``first`` row of its component, or null if it has no words."""
    candidates = _Candidates.find(docs, key, text, scheme)
    members = _compare_with_pivots(candidates, scheme)
    edges = verified_links(
        candidates.sets, candidates.met, members, scheme, True, block_shingles
    )
    pivots = members.select(col("label").alias("set_id")).distinct()
    edges = edges.union(members.join(pivots, "set_id").select("set_id", "label"))

    components = connected_components(edges).toDF("label", "component")
    labelled = members.join(components, "label", "left").select(
        "set_id", "component", "label"
    )
    assignments = candidates.classes.join(labelled, "set_id", "left")
    component = coalesce("component", "label", "set_id").alias("component")
    assignments = materialize(assignments.select(*DIGEST_COLUMNS, "first", component))
    first_rows = assignments.groupBy("component").agg(F.min("first").alias("first"))
    return candidates.for_each_row(
        lookup_join(assignments.drop("first"), first_rows, ["component"])
    )


def _build_scheme(threshold: float, words: int) -> SignatureScheme:
    return SignatureScheme(Fraction(threshold).limit_denominator(1_000_000), words)


def similarity_components(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    key: str = "doc_id",
    text: str = "text",
    *,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the `key`, ``n_shingles`` and ``component_id`` of each row.

    ``component_id`` is the smallest key in the row's connected component, where edges join
    documents with a similarity of at least `threshold`.
    """
    with scratch_scope() as keep:
        rows = _assign_components(
            docs, key, text, _build_scheme(threshold, words), block_shingles
        )
        result = rows.select("key", "size", coalesce("first.key", "key"))
        return keep(result.toDF(key, "n_shingles", "component_id"))


def similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    key: str = "doc_id",
    text: str = "text",
    *,
    block_shingles: int = BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs as two DataFrames, to avoid expanding duplicates into pairs.

    The first maps each row's `key` to its ``class_id``, the smallest key with the same shingle set.
    The second lists each pair of similar classes as ``class_a`` and ``class_b``, smaller key first.
    """
    scheme = _build_scheme(threshold, words)
    with scratch_scope() as keep:
        candidates = _Candidates.find(docs, key, text, scheme)
        members = (
            candidates.by_pivot()
            .toDF("set_id", "group")
            .join(candidates.sets, "set_id")
        )
        members = materialize(
            members.selectExpr("set_id", "size", "group", "set_id AS label")
        )
        edges = verified_links(
            candidates.sets, candidates.met, members, scheme, False, block_shingles
        )
        class_keys = candidates.classes.select("set_id", "first.key")
        for endpoint in edges.columns:
            edges = edges.join(class_keys.toDF(endpoint, f"key_{endpoint}"), endpoint)
        pairs = edges.select(
            least("key_a", "key_b"), greatest("key_a", "key_b")
        ).distinct()
        rows = candidates.for_each_row(
            candidates.classes.select(*DIGEST_COLUMNS, "first")
        )
        membership = rows.select("key", coalesce("first.key", "key")).toDF(
            key, "class_id"
        )
        return keep(membership), keep(pairs.toDF("class_a", "class_b"))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest key in each connected component.

    That row is returned unchanged and only once, even if it is duplicated in the input.
    """
    join_keys = unused_column_names(docs, *_ROW_KEY_COLUMNS)
    with scratch_scope() as keep:
        rows = _assign_components(
            docs, key, text, _build_scheme(threshold, words), BLOCK_SHINGLES
        )
        is_first = (col("row") == col("first.row")) & (
            col("variant") == col("first.variant")
        )
        row_counts = (
            rows.filter(col("size") > 0)
            .groupBy(*_ROW_KEY_COLUMNS, is_first.alias("stays"))
            .count()
        )
        duplicates = keep(
            row_counts.filter("not stays or count > 1").toDF(
                *join_keys, "stays", "count"
            )
        )

    keyed = docs.withColumns(row_key(join_keys, key, text))
    deduped = anti_join(keyed, duplicates.select(*join_keys))
    to_restore = duplicates.filter("stays")
    if not to_restore.isEmpty():
        deduped = deduped.unionByName(
            lookup_join(to_restore.select(*join_keys), keyed, join_keys).dropDuplicates(
                join_keys
            )
        )
    return deduped.drop(*join_keys)
