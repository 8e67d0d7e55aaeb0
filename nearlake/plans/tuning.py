"""Tune the number of clusters by building and evaluating an index for each candidate."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, lit, row_number

from nearlake import storage
from nearlake.functions.vectors import DIMENSION, is_usable, pack
from nearlake.operators.clustering import (
    GroupCounts,
    require_cluster_count,
    require_broadcastable,
    count_points_by_group,
)
from nearlake.operators.evaluation import tune_nprobe
from nearlake.operators.hierarchy import standard_nlist, train_codebooks
from nearlake.operators.search import exact_search
from nearlake.plans.indexing import index_points
from nearlake.runtime import materialize, staged

_STANDARD_FACTORS = (1 / 8, 1 / 2, 1, 2)


def sweep_nlist(
    vectors: DataFrame,
    queries: DataFrame,
    folder: str,
    nlists: Sequence[int] | None = None,
    target_percents: Sequence[int] = (90, 95, 99),
    *,
    dimension: int = DIMENSION,
    seed: int = 0,
) -> DataFrame:
    """Write an index for each value in `nlists` and compare their query cost at equal recall.

    `nlists` defaults to values around the standard size. The result has one row per index and
    recall target, with the required ``nprobe``, the leaf and posting ``comparisons`` per query, and
    the index size. The cheapest index for each target is flagged as ``recommended``. All codebooks
    are trained in the same passes over the data.
    """
    queries = queries.select("query_id", "embedding")
    valid_df = vectors.filter(is_usable("embedding", dimension))
    packed_df = valid_df.select(
        "doc_id", lit(0).alias("_group"), pack("embedding").alias("_vector")
    )
    with staged(packed_df) as points:
        counts = count_points_by_group(points)
        row_count = int(counts.rows[0])
        if nlists is None:
            nlists = [
                min(row_count, max(1, round(f * standard_nlist(row_count))))
                for f in _STANDARD_FACTORS
            ]
        nlists = sorted(set(nlists))
        for nlist in nlists:
            require_cluster_count("nlist", nlist, row_count)
        require_broadcastable(sum(nlists))

        trial_points = points.withColumn(
            "_group", explode(lit(list(range(len(nlists)))))
        )
        counts = GroupCounts(
            *(np.repeat(c, len(nlists)) for c in (counts.rows, counts.distinct))
        )
        indexes = [
            index_points(
                points,
                codebook,
                storage.join(folder, f"nlist-{codebook.nlist}"),
                ["doc_id"],
            )
            for codebook in train_codebooks(
                trial_points, counts, nlists, dimension, seed
            )
        ]
        corpus = points.select("doc_id", col("_vector").alias("embedding"))
        ground_truth = materialize(exact_search(queries, corpus, dimension=dimension))

    recall_curves = [
        tune_nprobe(
            queries, ground_truth, index.postings(), index.codebook, target_percents
        ).select(
            lit(index.codebook.nlist).alias("nlist"),
            "target_percent",
            "nprobe",
            col("reached").alias("recall"),
            "scanned_share",
            (index.codebook.nlist + row_count * col("scanned_share")).alias(
                "comparisons"
            ),
            lit(int(index.leaf_map.postings.max()))
            .cast("bigint")
            .alias("largest_cluster"),
            lit(sum(entry["size"] for entry in index.files))
            .cast("bigint")
            .alias("index_bytes"),
        )
        for index in indexes
    ]
    cost_window = Window.partitionBy("target_percent").orderBy("comparisons", "nlist")
    is_cheapest = row_number().over(cost_window) == 1
    return reduce(DataFrame.union, recall_curves).withColumn("recommended", is_cheapest)
