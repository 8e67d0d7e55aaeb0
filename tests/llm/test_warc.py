import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nearlake.errors import OutputExistsError
from nearlake.llm import archive, warc
from tests.llm.corpora import with_conflicting_columns

# Synthetic pages. One payload mimics a WARC record to test record injection.
INJECTED_WARC_RECORD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (5, "http://example.com/a", "<p>same</p>"),
    (2, "http://example.com/b c\r\nWARC-Type: revisit", "<p>same</p>"),
    (None, "http://example.com/c", "<p>same</p>"),
    (3, None, None),
    (4, "http://example.com/ü", ""),
    (6, "http://example.com/d", INJECTED_WARC_RECORD),
    (6, "http://example.com/d", INJECTED_WARC_RECORD),
    (7, "http://example.com/e", "long " * 1_000_000),
    *((n, f"http://example.com/{n}", "<p>same</p>") for n in range(10, 40)),
]


def make_pages_df(spark, rows=PAGES):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def record(fields: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%scontent-LENGTH:  %d\r\n\r\n%s\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


def write_and_read_warc(spark, folder: Path, content: bytes):
    folder.mkdir()
    (folder / "a crawl.warc").write_bytes(content)
    return warc.read_warc(spark, str(folder))


def test_pages_round_trip_through_warc_files_and_archive(spark, tmp_path):
    crawl_dir = tmp_path / "crawl"
    archive_dir = str(tmp_path / "archive")
    warc.write_warc(warc.build_page_records(make_pages_df(spark)), str(crawl_dir))
    archive.store_records(warc.read_warc(spark, str(crawl_dir)), archive_dir)
    restored = archive.restore_records(spark, archive_dir)

    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = min(
            key
            for key, _, other_html in PAGES
            if key and (other_html or "") == (html or "")
        )
        type_and_reference = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_reference))
    assert Counter(map(tuple, warc.index_pages(restored).collect())) == Counter(
        expected
    )

    written = b"".join(
        gzip.decompress(path.read_bytes()) for path in sorted(crawl_dir.glob("*.gz"))
    )
    rows = restored.orderBy("file", "ordinal").collect()
    assert (
        b"".join(row["header"] + row["payload"] + warc.RECORD_END for row in rows)
        == written
    )
    with pytest.raises(OutputExistsError):
        warc.write_warc(restored, str(crawl_dir))


def test_small_payloads_do_not_produce_revisit_records(spark):
    index = warc.index_pages(
        warc.build_page_records(make_pages_df(spark, PAGES[:5]), min_revisit_bytes=1)
    )
    assert {
        row["page_id"] for row in index.filter("record_type = 'revisit'").collect()
    } == {5, None}


def test_third_party_records_are_deduplicated_and_restored_exactly(
    spark, tmp_path, folder
):
    http = b"WARC-Type: response\r\nContent-Type: application/http;msgtype=response\r\n"
    first_batch = [
        record(b"X-Odd:\xff\r\n folded\r\n", b"\0body"),
        record(http, b"HTTP/1.0 200\n\n\0body"),
    ]
    second_batch = [
        record(http, b"HTTP/1.1 404\r\n\r\n\0body"),
        record(http, b"no end"),
        record(b"", b""),
    ]
    for name, records in (("first", first_batch), ("second", second_batch)):
        archive.store_records(
            write_and_read_warc(spark, tmp_path / name, b"".join(records)), folder
        )
    stored = archive.read_payloads(spark, folder).collect()
    assert sorted(row["payload"] for row in stored) == [b"", b"\0body"]
    rows = archive.restore_records(spark, folder).orderBy("file", "ordinal").collect()
    assert [
        row["header"] + row["payload"] + warc.RECORD_END for row in rows
    ] == first_batch + second_batch


def test_deduplicates_payloads_with_null_and_duplicate_keys(spark, folder):
    rows = [(1, b"a", b"x"), (1, b"a", b"x"), (1, b"b", b"y"), (None, None, None)]
    records = with_conflicting_columns(
        spark.createDataFrame(rows, "n int, header binary, payload binary")
    )
    archive.store_records(records, folder, ["n"])
    assert archive.read_payloads(spark, folder).count() == 3
    restored = map(tuple, archive.restore_records(spark, folder).collect())
    assert Counter(restored) == Counter([*rows[:3], (None, None, b"")])


# These records are intentionally corrupt.
@pytest.mark.parametrize(
    "content, complaint",
    [
        (record(b"", b"body")[:-6], "cut off"),
        (b"<html>", "malformed"),
        (
            record(b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\n", b"body"),
            "wrong payload",
        ),
    ],
)
def test_rejects_corrupt_records(spark, tmp_path, folder, content, complaint):
    with pytest.raises(Exception, match=complaint):
        archive.store_records(
            write_and_read_warc(spark, tmp_path / "crawl", content), folder
        )
    assert not Path(folder).exists()


def test_restore_detects_tampered_payload(spark, tmp_path, folder):
    archive.store_records(
        write_and_read_warc(spark, tmp_path / "crawl", record(b"", b"body")), folder
    )
    tampered = pa.table(
        {"address": [hashlib.sha256(b"body").digest()], "payload": [b"b0dy"]}
    )
    pq.write_table(tampered, f"{folder}/payloads/forged.parquet")
    with pytest.raises(Exception, match="lost or altered"):
        archive.restore_records(spark, folder).collect()


def test_empty_table(spark, tmp_path, folder):
    warc.write_warc(
        warc.build_page_records(make_pages_df(spark, [])), str(tmp_path / "crawl")
    )
    archive.store_records(warc.read_warc(spark, str(tmp_path / "crawl")), folder)
    assert warc.index_pages(archive.restore_records(spark, folder)).collect() == []
