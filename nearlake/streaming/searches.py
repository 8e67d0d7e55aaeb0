"""Streaming queries that serve and monitor text search requests.

Requests are deduplicated by id without a watermark, so duplicates are dropped however late they
arrive. The state is a few bytes per request; use Spark's RocksDB state store for a long-running
stream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_if,
    inline,
    size,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from nearlake import storage
from nearlake.functions.encoding import embedding
from nearlake.functions.expressions import pushdown_barrier
from nearlake.models.codebook import Codebook
from nearlake.models.encoder import Encoder
from nearlake.models.probing import Probing
from nearlake.operators.assignment import probes
from nearlake.operators.requests import deduplicate_text_requests
from nearlake.operators.search import DEFAULT_K
from nearlake.plans.searching import semantic_search
from nearlake.sources.index import Index
from nearlake.sources.keyed_files import KeyedFiles
from nearlake.sources.tables import write_table
from nearlake.streaming.commits import (
    State,
    UpsertTable,
    commit_each_batch,
    read_appended,
)

CLUSTER_LOAD = UpsertTable(
    "load",
    "hour_start timestamp, cid_bucket bigint, probes bigint, requests bigint, clusters bigint",
    ["hour_start", "cid_bucket"],
)

_ANSWER_SCHEMA = "request_id bigint, rank int, doc_id bigint, distance double, title string, url string"


def answer_requests(
    requests: DataFrame,
    index: Index,
    documents: DataFrame | KeyedFiles,
    encoder: Encoder,
    output: str,
    probing: Probing | int | None = None,
    k: int = DEFAULT_K,
) -> DataStreamWriter:
    """Append the top `k` documents for each new request to the `answers` table.

    Hits depend only on the request, so identical queries return identical results in every
    micro-batch. If `documents` is a `KeyedFiles`, only the files that contain a hit are read.
    """
    encoder.require_match(index.model)
    columns = ["request_id", "rank", *index.key, "distance", "title", "url"]

    def write_batch(batch_df: DataFrame, batch_dir: str, state: State) -> State:
        hits = semantic_search(index, documents, encoder, batch_df, probing, k).select(
            *columns
        )
        write_table(hits, storage.join(batch_dir, "answers"))
        return state

    return commit_each_batch(deduplicate_text_requests(requests), output, write_batch)


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    return read_appended(spark, output, "answers", _ANSWER_SCHEMA)


def track_cluster_load(
    requests: DataFrame, encoder: Encoder, codebook: Codebook, output: str, nprobe: int
) -> DataStreamWriter:
    """Upsert probe counts per UTC hour and bucket into `CLUSTER_LOAD`.

    Hourly windows never close, so late requests are still counted. The state for each window is
    bounded by the number of cluster ids in the codebook.
    """
    deduplicated = deduplicate_text_requests(
        requests.filter(col("requested_at").isNotNull()), "requested_at"
    )
    leaves = probes(codebook, embedding(encoder, "query_text", packed=True), nprobe)
    buckets = col("leaves.cid_bucket")
    # Count only each request's first probe of a bucket to get a distinct count without a set.
    is_first_probe = array_position(buckets, col("cid_bucket")) == col("probe_rank")
    hourly_load = (
        deduplicated.select("requested_at", pushdown_barrier(leaves=leaves))
        .select("*", inline("leaves"))
        .groupBy(window("requested_at", "1 hour"), "cid_bucket")
        .agg(
            count("*").alias("probes"),
            count_if(is_first_probe).alias("requests"),
            size(collect_set("cid")).cast("bigint").alias("clusters"),
        )
        .withColumn("hour_start", col("window.start"))
    )

    def write_batch(batch_df: DataFrame, batch_dir: str, state: State) -> State:
        return CLUSTER_LOAD.upsert(batch_df, output, batch_dir, state)

    return commit_each_batch(hourly_load, output, write_batch).outputMode("update")
