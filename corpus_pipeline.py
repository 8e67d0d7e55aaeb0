"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All stages
except the last preserve their input columns, including extra ones. Any column may be null, rows
may be duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, length, size, when

from nearlake.llm import bpe, jaccard, language, mixing, pii
from nearlake.llm.queries import MIX_BUDGET, MIX_MAX_RATE, MIX_WEIGHTS, VOCABULARY
from nearlake.llm.tables import read_table
from nearlake.runtime import materialize, scratch_scope, repartition_if_small


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match a labelled language.

    The classifier is trained on ``lang`` but predicts from the text alone, so unlabelled documents
    can be kept. If there are no labels, only documents without letters are dropped.
    """
    return language.keep_languages(
        repartition_if_small(docs), language.fit_languages(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity of their five-word shingles.

    Keeps the smallest id in each connected component. Documents with no words are always kept.
    """
    return jaccard.drop_near_duplicates(
        repartition_if_small(docs), threshold=0.8, words=5
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plain and obfuscated PII with tags and recompute ``n_chars``, preserving nulls."""
    masked_df = repartition_if_small(docs).withColumn(
        "text", when(isnotnull("text"), pii.redact("text"))
    )
    return masked_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words; copies keep their id."""
    return mixing.mix_sources(docs, MIX_WEIGHTS, MIX_BUDGET, MIX_MAX_RATE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; null text produces no tokens."""
    encoded_df = repartition_if_small(docs).withColumn(
        "token_ids", bpe.encode("text", bpe.load_vocabulary(VOCABULARY))
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_scope() as retain:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return retain(final_stage(spark, docs, sf_dir))
