"""Build, read and write WARC 1.1 records as DataFrames.

Each record is a row with two binary columns. ``header`` holds every byte before the payload: the
WARC fields and, in an HTTP record, the HTTP headers. ``payload`` holds the rest of the record block.
"""

import io
import itertools
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    when,
    xxhash64,
)

from nearlake import storage
from nearlake.errors import CheckFailed, OutputExistsError
from nearlake.functions.batches import ColumnLike, column, map_batches
from nearlake.llm.texts import utf8_bytes
from nearlake.operators.joins import lookup_join
from nearlake.runtime import materialize

RECORD_END = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]+)[ \t]*\r$")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^content-type:[ \t]*application/http\b")
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n|\Z")

_BATCH_BYTES = 4 << 20
_MAX_BROADCAST_BYTES = 32 << 20
_GZIP_FORMAT = 31


def sha1_base32(payload: ColumnLike) -> Column:
    """Compute the conventional WARC digest: SHA-1 encoded as Base32 (RFC 4648)."""
    hex_digest = sha1(payload)
    chunks = (
        conv(substring(hex_digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
    )
    digits = concat(*(lpad(chunk, 8, "0") for chunk in chunks))
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def header_field(name: str, header: ColumnLike = "header") -> Column:
    """Extract the value of a WARC header field, or null if the field is missing."""
    fields = substring_index(column(header).cast("string"), "\r\n\r\n", 1)
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r]*)"
    return get(regexp_extract_all(fields, lit(pattern)), 0)


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a WARC or HTTP header, omitting fields with a null value."""
    field_lines = (
        concat(lit(f"{name}: "), lit(value)) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *field_lines, lit("\r\n"))


def _record_id(page_id: Column, url: Column, content_hash: Column) -> Column:
    """Generate a deterministic name-based UUID so reruns and task retries write the same record."""
    digest = md5(concat_ws(" ", page_id.cast("string"), url, content_hash))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Find captures that duplicate an earlier page's payload, with that page as ``original``."""
    eligible_df = captures.filter(length("payload") >= min_bytes)
    digests = materialize(eligible_df.select("capture", "address", "page_id", "url"))
    earliest = F.min(
        struct(isnull("page_id").alias("unknown"), "page_id", "url", "capture")
    )
    originals = digests.groupBy("address").agg(
        earliest.alias("original"), count("*").alias("n")
    )
    duplicates = lookup_join(digests, originals.filter(col("n") > 1), ["address"])
    duplicates = duplicates.filter(col("capture") != col("original.capture"))
    revisits = materialize(
        duplicates.select("capture", "address", "original").distinct()
    )
    (estimated_bytes,) = revisits.agg(F.sum(octet_length("original.url") + 128)).first()
    return (
        broadcast(revisits)
        if (estimated_bytes or 0) <= _MAX_BROADCAST_BYTES
        else revisits
    )


def build_page_records(
    pages: DataFrame,
    key: str = "page_id",
    url_col: str = "url",
    content_col: str = "html",
    *,
    date: Column | str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Build one WARC record per page, with its `key` in the ``Page-ID`` field.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest key, then
    URL, becomes a ``response``, and the rest become ``revisit`` records without a payload. Rows
    that are equal in all three columns produce identical records. Null content is treated as empty,
    null keys sort last, and a null URL becomes ``about:blank``. Other columns are not read.
    """
    target_uri = coalesce(col(url_col), lit("about:blank"))
    for character in " \r\n":
        target_uri = replace(target_uri, lit(character), lit(f"%{ord(character):02X}"))
    captures = pages.select(
        xxhash64(col(key), target_uri).alias("capture"),
        sha2(utf8_bytes(content_col), 256).alias("address"),
        col(key).alias("page_id"),
        target_uri.alias("url"),
        lit(date).alias("date"),
        utf8_bytes(content_col).alias("payload"),
    )
    joined_df = captures.join(
        _find_revisits(captures, min_revisit_bytes), ["capture", "address"], "left"
    )

    original = col("original")
    content_hash = col("address")
    stored_payload = when(original.isNull(), col("payload")).otherwise(lit(b""))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": length("payload"),
        },
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(original.isNull(), "response").otherwise("revisit"),
            "WARC-Record-ID": _record_id(col("page_id"), col("url"), content_hash),
            "WARC-Date": col("date"),
            "WARC-Target-URI": col("url"),
            "WARC-Payload-Digest": concat(lit("sha1:"), sha1_base32("payload")),
            "WARC-Profile": when(original.isNotNull(), _REVISIT_PROFILE),
            "WARC-Refers-To": when(
                original.isNotNull(),
                _record_id(original["page_id"], original["url"], content_hash),
            ),
            "WARC-Refers-To-Target-URI": original["url"],
            "Page-ID": col("page_id"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": length(http_header) + length(stored_payload),
        },
    )
    header = concat(warc_header, http_header).cast("binary")
    return joined_df.select(header.alias("header"), stored_payload.alias("payload"))


def index_pages(records: DataFrame) -> DataFrame:
    """Return the page id, type, payload size and digest of each record from `build_page_records`.

    Size and digest are computed from the stored bytes. A revisit uses the response it ``refers_to``.
    """
    entries = materialize(
        records.select(
            header_field("Page-ID").try_cast("bigint").alias("page_id"),
            length("payload").cast("bigint").alias("payload_bytes"),
            sha1_base32("payload").alias("payload_digest"),
            header_field("WARC-Type").alias("record_type"),
            coalesce(*map(header_field, ["WARC-Refers-To", "WARC-Record-ID"])).alias(
                "holder"
            ),
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses = entries.filter(~is_revisit)
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = entries.filter(is_revisit).select("page_id", "record_type", "holder")
    resolved_df = lookup_join(revisits, originals, ["holder"], "left")
    return responses.unionByName(resolved_df, allowMissingColumns=True).drop("holder")


def write_warc(records: DataFrame, output_dir: str, compression_level: int = 1) -> None:
    """Write one ``.warc.gz`` file per partition to a new directory, one gzip member per record.

    Files are written atomically, and a retried task overwrites its own file. Sort within partitions
    first if record order matters. Null payloads are written as empty, and rows with a null header
    are skipped.
    """
    if storage.exists(output_dir):
        raise OutputExistsError(f"{output_dir} already exists")

    def write_partition(batches):
        gzip_members = (
            zlib.compress(
                header.as_py() + payload.as_py() + RECORD_END,
                compression_level,
                _GZIP_FORMAT,
            )
            for batch in batches
            for header, payload in zip(*batch.columns)
        )
        filename = f"part-{TaskContext.get().partitionId():05}.warc.gz"
        if first := next(gzip_members, None):
            storage.write_blocks(
                storage.join(output_dir, filename),
                itertools.chain([first], gzip_members),
            )
        yield from ()

    valid_df = records.filter(isnotnull("header")).select(
        "header", utf8_bytes("payload")
    )
    map_batches(valid_df, write_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()
    storage.write_bytes(storage.join(output_dir, "_SUCCESS"), b"")


def parse_records(stream: BinaryIO, name: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and payload of each record in an uncompressed stream."""
    while version := stream.readline():
        lines = [version]
        while version.startswith(b"WARC/") and lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        fields = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(fields)
        block = stream.read(int(length_match[1])) if length_match else b""
        if length_match is None or stream.read(len(RECORD_END)) != RECORD_END:
            raise CheckFailed(f"{name} is cut off or malformed at {fields[:200]!r}")
        payload_start = (
            _END_OF_HTTP_HEAD.search(block).end()
            if _HTTP_CONTENT_TYPE.search(fields)
            else 0
        )
        yield fields + block[:payload_start], block[payload_start:]


def _read_file(path: str) -> Iterator[pa.RecordBatch]:
    with storage.open_file(path) as source:
        stream = (
            pa.CompressedInputStream(source, "gzip") if path.endswith(".gz") else source
        )
        records, rows, batch_bytes = (
            parse_records(io.BufferedReader(stream), path),
            [],
            0,
        )
        for ordinal, (header, payload) in enumerate(records):
            rows.append(
                {"file": path, "ordinal": ordinal, "header": header, "payload": payload}
            )
            if (
                batch_bytes := batch_bytes + len(header) + len(payload)
            ) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read records from all ``.warc`` and ``.warc.gz`` files under `input_dir`.

    Each record includes its source ``file`` and its ``ordinal`` in that file. Tasks stream the
    files, so they can be of any size. A malformed or truncated file fails the job.
    """

    def read_partition(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _read_file(path)

    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    files = (
        spark.read.format("binaryFile")
        .options(**options)
        .load(input_dir)
        .select("path")
    )
    return map_batches(
        files,
        read_partition,
        "file string, ordinal bigint, header binary, payload binary",
    )
