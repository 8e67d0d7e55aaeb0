"""Predefined corpus jobs. Each takes a session and a directory of `nearlake.llm.tables` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    floor,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from nearlake.llm import (
    archive,
    bpe,
    jaccard,
    language,
    mixing,
    pii,
    repeats,
    toxicity,
    warc,
)
from nearlake.llm.tables import read_table
from nearlake.llm.texts import word_count
from nearlake.llm.top_k import exact_top_k, is_finite_vector
from nearlake.llm.training import held_out
from nearlake.runtime import (
    scratch_path,
    scratch_scope,
    repartition_if_small,
    temporary_path,
)

VOCABULARY = "word_bpe_49k.json"

MIX_WEIGHTS = mixing.repeating_weights(3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_RATE = 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    round_trip = bpe.round_trip("text", bpe.load_vocabulary(VOCABULARY))
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", round_trip.alias("trip"))
        .select(
            "doc_id",
            (length("trip.packed_ids") / 4).cast("bigint").alias("n_tokens"),
            sha2("trip.packed_ids", 256).alias("ids_sha256"),
            sha2("trip.decoded", 256).alias("decoded_sha256"),
        )
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    train_docs = read_table(spark, data_dir, "documents").filter(~held_out("doc_id"))
    prediction = language.identify_language("text", language.fit_languages(train_docs))
    return (
        _read_documents(spark, data_dir)
        .select(
            "doc_id", held_out("doc_id").alias("held_out"), prediction.alias("guess")
        )
        .select(
            "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
        )
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding itself.

    Embeddings are first quantized to steps of 1/64.
    """
    fixed_point = transform("embedding", lambda value: floor(value.cast("double") * 64))
    valid_rows = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    vectors = valid_rows.withColumn("embedding", fixed_point)
    return exact_top_k(
        vectors, vectors.filter(col("vec_id") % 20 == 0), 20, skip_own=True
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard.similarity_components(
        _read_documents(spark, data_dir), threshold=0.9, words=3
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 20% ``held_out`` split from training."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out("doc_id"))
    model = toxicity.fit_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    )
    score = toxicity.toxicity_score("text", model).alias("score")
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", held_out("doc_id").alias("held_out"), score)
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages as WARC files, archive them by content, and index the restored records."""
    archive_dir = scratch_path(spark, "archive")
    with scratch_scope():
        crawl_dir = temporary_path(spark, "crawl")
        warc.write_warc(
            warc.build_page_records(read_table(spark, data_dir, "pages")), crawl_dir
        )
        archive.store_records(warc.read_warc(spark, crawl_dir), archive_dir)
    return warc.index_pages(archive.restore_records(spark, archive_dir))


def balance_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 150% the size of the corpus.

    Source weights cycle through 3, 1, 2, and each document is sampled at most twice.
    """
    doc_sizes = mixing.measure_documents(
        read_table(spark, data_dir, "documents"), word_count("text")
    )
    plan = mixing.plan_mix(doc_sizes, MIX_WEIGHTS, MIX_BUDGET, MIX_MAX_RATE)
    return plan.with_shares(doc_sizes, col("size"), "share", key="key").select(
        col("key").alias("doc_id"),
        "size",
        "share.source_size",
        "share.target",
        (col("share.copies") * col("size")).alias("taken"),
        "share.copies",
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII ``spans``, plus counts and a digest of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", *(span[name] for name in fields))
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    plain_spans = F.filter("found", lambda span: ~span["disguised"])
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", pii.detect_pii("text").alias("found"))
        .select(
            "doc_id",
            *(count_spans(kind).alias(f"n_{kind}") for kind in pii.KINDS),
            sha2(format_spans(plain_spans), 256).alias("base_sha256"),
            format_spans(col("found")).alias("spans"),
        )
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte passages that occur more than once and return per-document statistics."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return repeats.remove_repeats(_read_documents(spark, data_dir), length=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
