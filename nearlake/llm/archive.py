"""A content-addressed archive of WARC records.

The archive is a directory with two Parquet tables. ``payloads`` stores deduplicated payloads, keyed
by their SHA-256 in ``address``. ``headers`` stores each record's raw header bytes and payload
address. Joining the two restores the original records byte for byte.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    struct,
    unhex,
    when,
)

from nearlake import storage
from nearlake.llm.texts import utf8_bytes
from nearlake.llm.warc import header_field, sha1_base32
from nearlake.operators.joins import lookup_join, anti_join
from nearlake.runtime import materialize, scratch_scope
from nearlake.sources.tables import SCAN_WRITE_OPTIONS, empty_table

_PAYLOAD_SCHEMA = "address binary, payload binary"


def _content_address(payload_col: str) -> Column:
    return unhex(sha2(payload_col, 256))


def _value_or_raise(value: Column, is_valid: Column, error_prefix: str) -> Column:
    message = concat_ws(" ", lit(error_prefix), header_field("WARC-Record-ID"))
    return when(is_valid, value).otherwise(raise_error(message))


def _matches_header_digest() -> Column:
    """Check the payload against its header's base-32 SHA-1, if any. Revisit records always pass."""
    expected = regexp_extract(
        header_field("WARC-Payload-Digest"), "^sha1:([A-Z2-7]{32})$", 1
    )
    digest_matches = coalesce(expected, lit("")).isin(lit(""), col("sha1"))
    return digest_matches | (header_field("WARC-Type") == "revisit")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    path = storage.join(folder, "payloads")
    if not storage.exists(path):
        return empty_table(spark, _PAYLOAD_SCHEMA)
    return spark.read.schema(_PAYLOAD_SCHEMA).parquet(path)


def _new_payloads(df: DataFrame, headers: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate payloads by address and exclude those already in `existing`.

    If ``origin`` is unique per row, deduplication uses only the digests and shuffles no payloads.
    """
    addresses = headers.select("address", "origin")
    if not addresses.groupBy("origin").count().filter("count > 1").isEmpty():
        return df.dropDuplicates(["address"]).join(existing, "address", "left_anti")
    first_origins = addresses.groupBy("address").agg(F.min("origin").alias("origin"))
    to_insert = first_origins.join(existing, "address", "left_anti")
    duplicates = materialize(
        addresses.select("origin").join(to_insert, "origin", "left_anti")
    )
    return anti_join(df, duplicates)


def store_records(
    records: DataFrame, folder: str, key_cols: Sequence[str] = ("file", "ordinal")
) -> None:
    """Append records to the archive in `folder`, creating it if needed.

    `key_cols` are stored with the headers and may contain nulls or duplicates; other columns are
    dropped. Null payloads are treated as empty. Duplicate records are preserved, and empty input
    adds no records. A ``WARC-Payload-Digest`` mismatch fails the job before anything is written.

    Payloads are written first, so an interrupted run never leaves orphaned headers. Concurrent
    writers are not supported.
    """
    df = records.select(struct(*key_cols), "header", utf8_bytes("payload"))
    df = df.toDF("origin", "header", "payload")
    df = df.withColumns(
        {"address": _content_address("payload"), "sha1": sha1_base32("payload")}
    )
    verified = _value_or_raise(
        col("address"), _matches_header_digest(), "wrong payload digest in"
    )
    with scratch_scope():
        headers = materialize(df.select("origin", "header", verified.alias("address")))
        existing = read_payloads(records.sparkSession, folder).select("address")
        payloads = _new_payloads(df, headers, existing).select("address", "payload")
        for name, table in (("payloads", payloads), ("headers", headers)):
            table.write.options(**SCAN_WRITE_OPTIONS).mode("append").parquet(
                storage.join(folder, name)
            )


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return all archived records with their key columns, ``header`` and ``payload``.

    Payload hashes are verified on read; a missing or corrupt payload fails the job. Payloads
    shared by many records are spread across tasks to mitigate join skew.
    """
    headers = spark.read.parquet(storage.join(folder, "headers"))
    joined = lookup_join(headers, read_payloads(spark, folder), ["address"], "left")
    digest_matches = _content_address("payload") == col("address")
    payload = _value_or_raise(
        col("payload"), digest_matches, "lost or altered payload of"
    )
    return joined.select("origin.*", "header", payload.alias("payload"))
