"""Build and search one index per corpus edition, using shared Spark jobs.

Edition sizes are skewed, from a few vectors to a large share of the corpus. One job per edition
would underuse the cluster on small editions, while one task per edition would bottleneck on large
ones. Editions are therefore processed in batches whose codebooks fit in a single broadcast, as
limited by `wave_leaves`.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, count, isnull, lit, when

from nearlake import storage
from nearlake.errors import ArtifactMismatchError
from nearlake.functions.batches import (
    apply_arrow_udf,
    lengths_to_offsets,
    to_matrix,
    to_struct,
)
from nearlake.functions.expressions import constant_array, constant_at, index_of
from nearlake.functions.geometry import normalize_rows
from nearlake.functions.lvq import quantize
from nearlake.functions.vectors import DIMENSION, is_usable, pack
from nearlake.layout import MANIFEST_NAME, POSTINGS_FOLDER
from nearlake.models.centres import GROUPED_SLICE_ROWS, Centres
from nearlake.models.codebook import MAX_LEAVES, Codebook
from nearlake.models.probing import LeafMap, Probing
from nearlake.operators.assignment import POSTING_SCHEMA
from nearlake.operators.clustering import (
    GroupCounts,
    approx_distinct_vectors,
    require_cluster_count,
)
from nearlake.operators.hierarchy import standard_nlist, train_codebooks
from nearlake.operators.ordering import top_k
from nearlake.operators.search import DEFAULT_K, search_index
from nearlake.runtime import cached, collect_bounded, broadcast_model, staged
from nearlake.sources.editions import EditionIndexes, open_completed_indexes
from nearlake.sources.index import (
    key_fields,
    fields_to_ddl,
    write_codebook,
    write_manifest,
)
from nearlake.sources.postings import (
    PostingFiles,
    describe_posting_files,
    relativize_entries,
    write_sorted,
)
from nearlake.sources.tables import empty_table

MAX_EDITIONS = 100_000
# Every training task holds a batch's centres and their sums: 25 MB each at 384 dimensions.
TRAINING_LEAVES = 8192

_EDITIONS_PER_BATCH = 512
# Staged vectors are sorted by edition, so small Parquet pages let a batch skip other editions.
_STAGING_WRITE_OPTIONS = {"parquet.page.row.count.limit": "128"}


def _batch_editions(leaves: Sequence[int], max_leaves: int) -> Iterator[slice]:
    """Yield slices of editions with at most `max_leaves` leaves in total, or a single edition."""
    start, offsets = 0, lengths_to_offsets(leaves)
    while start < len(leaves):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_leaves, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + _EDITIONS_PER_BATCH)
        yield slice(start, stop)
        start = stop


def index_per_edition(
    vectors: DataFrame,
    root: str,
    *,
    by: str = "edition",
    key: Sequence[str] = ("doc_id",),
    column: str = "embedding",
    nlist: Callable[[int], int] = standard_nlist,
    dimension: int = DIMENSION,
    seed: int = 0,
    wave_leaves: int = TRAINING_LEAVES,
) -> EditionIndexes:
    """Train and write an index for each value of the string column `by`, smallest edition first.

    Editions with a completed index in `root` are skipped, so a failed run can be retried.
    """
    spark = vectors.sparkSession
    fields = key_fields(vectors, [by, *key])
    completed = open_completed_indexes(spark, root)
    for index in completed.values():
        if (index.key_schema, index.settings["dimension"]) != (
            fields_to_ddl(fields),
            dimension,
        ):
            raise ArtifactMismatchError(
                f"{index.manifest_path} has another key or dimension"
            )

    is_indexed = array_contains(constant_array(list(completed), "string"), col(by))
    pending = vectors.filter(~is_indexed & is_usable(column, dimension))
    pending = pending.select(
        by, *key, pack(column).alias("_vector")
    ).sortWithinPartitions(by)
    with staged(pending, **_STAGING_WRITE_OPTIONS) as packed:
        sizes = packed.groupBy(by).agg(
            count("*").alias("rows"), approx_distinct_vectors()
        )
        sizes = collect_bounded(sizes, MAX_EDITIONS, "the list of editions")
        sizes = sizes.sort_by([("rows", "ascending"), (by, "ascending")])
        editions, rows, distinct = (values.to_numpy() for values in sizes.columns)
        nlists = [nlist(int(row_count)) for row_count in rows]
        for leaf_count, row_count in zip(nlists, rows):
            require_cluster_count("nlist", leaf_count, row_count)

        for batch in _batch_editions(nlists, wave_leaves):
            points = packed.filter(col(by).isin(editions[batch].tolist()))
            points = points.withColumn("_group", index_of(editions[batch], by))
            group_counts = GroupCounts(
                rows[batch], np.minimum(rows[batch], distinct[batch])
            )
            trained = train_codebooks(
                points, group_counts, nlists[batch], dimension, seed
            )
            codebooks = {
                name: codebook.as_stored()
                for name, codebook in zip(editions[batch], trained)
            }
            _write_batch(points, codebooks, root, [by, *key])
    return EditionIndexes(spark, fields, open_completed_indexes(spark, root))


def _encode_batch(
    points: DataFrame, codebooks: Sequence[Codebook], key: Sequence[str]
) -> DataFrame:
    """Encode postings with each group's codebook; ``_slot`` is the leaf index across the batch."""
    nlists = np.array([codebook.nlist for codebook in codebooks])
    centres_bc = broadcast_model(
        Centres(np.concatenate([codebook.leaves for codebook in codebooks]), nlists)
    )
    cids = np.concatenate([codebook.cids for codebook in codebooks])
    buckets = np.concatenate([codebook.buckets for codebook in codebooks])

    def encode_posting(vectors: pa.Array, groups: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(to_matrix(vectors))
        slots, _ = centres_bc.value.assign(unit_vectors, groups.to_numpy())
        return to_struct(
            _slot=slots,
            cid=cids[slots],
            cid_bucket=buckets[slots],
            **quantize(unit_vectors),
        )

    schema = f"_slot bigint, {POSTING_SCHEMA}"
    input_columns = ("_vector", "_group")
    encoded = apply_arrow_udf(
        encode_posting, schema, *input_columns, slice_rows=GROUPED_SLICE_ROWS
    )
    return points.withColumn("_posting", encoded).select("_group", *key, "_posting.*")


def _write_batch(
    points: DataFrame, codebooks: Mapping[str, Codebook], root: str, key: Sequence[str]
) -> None:
    """Write the postings of all editions in the batch in one job, then each edition's manifest."""
    codebook_list = list(codebooks.values())
    slugs = [storage.slug(name) for name in codebooks]
    offsets = lengths_to_offsets([codebook.nlist for codebook in codebook_list])
    dimension = codebook_list[0].dimension
    # A unique folder per attempt isolates this write from files left by failed attempts.
    attempt_id = uuid.uuid4().hex[:12]
    partition_columns = {
        "index": constant_at(slugs, "string", "_group"),
        POSTINGS_FOLDER: lit(attempt_id),
    }
    with cached(_encode_batch(points, codebook_list, key)) as postings:
        counts = postings.groupBy("_slot").count().toArrow()
        cluster_rows = np.zeros(offsets[-1], np.int64)
        cluster_rows[counts["_slot"].to_numpy()] = counts["count"]
        output_df = postings.withColumns(partition_columns)
        write_sorted(
            output_df,
            root,
            key,
            cluster_rows,
            dimension,
            folders=list(partition_columns),
        )

    index_folders = [storage.join(root, f"index={slug}") for slug in slugs]
    paths = [
        list(storage.list_data_files(f"{folder}/{POSTINGS_FOLDER}={attempt_id}"))
        for folder in index_folders
    ]
    file_metadata = describe_posting_files(
        points.sparkSession, [p for edition_paths in paths for p in edition_paths]
    )
    entries_by_path = {entry["path"]: entry for entry in file_metadata}
    for group, (edition, folder) in enumerate(zip(codebooks, index_folders)):
        files = relativize_entries(
            [entries_by_path[path] for path in paths[group]], folder
        )
        posting_files = PostingFiles(
            files, cluster_rows[offsets[group] : offsets[group + 1]]
        )
        hierarchy = write_codebook(codebook_list[group], folder)
        path, fields = storage.join(folder, MANIFEST_NAME), key_fields(points, key)
        write_manifest(
            path, dimension, fields, hierarchy, posting_files, edition=edition
        )


def search_edition_indexes(
    indexes: EditionIndexes,
    queries: DataFrame,
    probing: Probing | int | None = None,
    k: int = DEFAULT_K,
    *,
    query_key: Sequence[str] = ("query_id",),
    column: str = "embedding",
    wave_leaves: int = MAX_LEAVES,
) -> DataFrame:
    """Search the index for each query's edition, or all indexes if its edition is null.

    Hits contain `query_key`, the index key including the hit's edition, ``distance`` and ``rank``.
    """
    if not indexes.members:
        schema = f"{queries.select(*query_key).schema.toDDL()}, {fields_to_ddl(indexes.key_fields)}"
        return empty_table(indexes.spark, f"{schema}, distance double, rank int")
    members = list(indexes.members.items())
    results = []
    for batch_slice in _batch_editions(
        [index.settings["nlist"] for _, index in members], wave_leaves
    ):
        batch = replace(indexes, members=dict(members[batch_slice]))
        scope = when(isnull(batch.by), LeafMap.EVERYWHERE).otherwise(batch.scope())
        query_df = queries.select(*query_key, column, scope.alias("_scope")).dropna(
            subset=["_scope"]
        )
        results.append(
            search_index(batch, query_df, probing, k, column=column).drop("probes")
        )
    if len(results) == 1:
        return results[0]
    return top_k(
        reduce(DataFrame.unionByName, results), k, query_key, ["distance", *indexes.key]
    )
