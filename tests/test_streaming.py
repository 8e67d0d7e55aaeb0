"""Test that streaming jobs recover from failures injected just before and after a commit."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from nearlake import storage
from nearlake.operators.assignment import select_probes
from nearlake.operators.embedding import embed_queries
from nearlake.operators.requests import deduplicate_text_requests
from nearlake.plans.searching import index_documents, semantic_search
from nearlake.queries.documents_sql import NUMBERED_ARTICLES, PAGE_STATES
from nearlake.queries.indexes_sql import DECODED_POSTINGS
from nearlake.sources.index import open_index
from nearlake.sources.tables import SCHEMAS
from nearlake.sources.versions import VersionStore
from nearlake.streaming import articles, searches, uploads, vectors
from nearlake.streaming.commits import (
    UpsertTable,
    commit_each_batch,
    read_committed_state,
    read_appended,
)
from tests.brute_force import (
    assert_rows_equal,
    distances,
    select_fields,
    collect_rows,
    unit,
)
from tests.helpers import setting
from tests.odd_tables import START


class StreamFeeder:
    """Append rows to a streaming job's input, restarting the job for each batch."""

    def __init__(self, spark, tmp_path, monkeypatch):
        self.spark, self.monkeypatch = spark, monkeypatch
        self.inbox = str(tmp_path / "inbox")
        self.output = str(tmp_path / "output")

    def deliver(self, df, job, crashing=False):
        df.coalesce(1).write.parquet(self.inbox, mode="append")

        def run_query():
            stream = self.spark.readStream.schema(df.schema).parquet(self.inbox)
            job(stream, self.output).trigger(
                availableNow=True
            ).start().awaitTermination()

        for commit_fn in (lambda *_: None, VersionStore.commit) if crashing else ():
            with self.monkeypatch.context() as patch:
                patch.setattr(
                    VersionStore, "commit", lambda *args: (commit_fn(*args), 1 / 0)
                )
                with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
                    run_query()
        run_query()


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    return StreamFeeder(spark, tmp_path, monkeypatch)


def test_articles_get_stable_contiguous_ids(spark, odd, table, encoder, feed):
    def job(stream, output):
        return articles.embed_articles(stream, encoder, output)

    feed.deliver(table("articles").filter("source_order > 0"), job)
    first_batch_rows = collect_rows(articles.documents(spark, feed.output))
    feed.deliver(table("articles").filter("source_order <= 0"), job, crashing=True)

    documents_df = articles.documents(spark, feed.output)
    assert_rows_equal(
        documents_df.filter("source_order > 0"), first_batch_rows, "doc_id"
    )
    rows_in_arrival_order = sorted(
        odd.sql(NUMBERED_ARTICLES), key=lambda r: (r["source_order"] <= 0, r["doc_id"])
    )
    expected = [
        {"doc_id": doc_id, "embedding": odd.model.embed_document(row)}
        for doc_id, row in enumerate(rows_in_arrival_order)
    ]
    assert_rows_equal(articles.vectors(spark, feed.output), expected, "doc_id", 1e-6)
    assert documents_df.count() == len(expected)
    quarantine_df = read_appended(spark, feed.output, "quarantine", "id string")
    assert "1.0" in {row.id for row in quarantine_df.collect()}


def test_stale_change_does_not_overwrite_newer_state(spark, odd, table, encoder, feed):
    def job(stream, output):
        return articles.track_pages(stream, encoder, output)

    changes_df = table("article_changes")
    stale_rows = [
        (-n, START - timedelta(days=400), "upsert", n, "Old", "u", "x" * 80)
        for n in (1, 5, 44)
    ]
    late_df = changes_df.filter("change_id % 2 = 0").union(
        spark.createDataFrame(stale_rows, changes_df.schema)
    )
    feed.deliver(changes_df.filter("change_id % 4 != 0"), job)
    feed.deliver(late_df, job, crashing=True)
    pages_df = articles.PAGES.read(spark, feed.output)
    assert_rows_equal(pages_df.drop("embedding"), odd.sql(PAGE_STATES), "page_id")
    assert pages_df.filter("(status = 'live') = (embedding IS NULL)").count() == 0


def test_index_manifests_remain_valid_after_append(spark, odd, table, codebook, feed):
    def job(stream, output):
        return vectors.index_vectors(stream, codebook, output)

    feed.deliver(table("doc_vectors").filter("edition = 'big'"), job)
    first_index = vectors.open_current_index(spark, feed.output)
    feed.deliver(table("doc_vectors").filter("edition != 'big'"), job, crashing=True)

    latest_index = vectors.open_current_index(spark, feed.output)
    expected = [
        select_fields(row, "doc_id cid cid_bucket lo scale code")
        for row in odd.sql(DECODED_POSTINGS)
    ]
    assert_rows_equal(latest_index.postings(), expected, "doc_id")
    assert (
        open_index(spark, first_index.manifest_path).postings().count()
        == first_index.ntotal
        < latest_index.ntotal
    )
    assert (
        read_appended(spark, feed.output, "quarantine", "reason string").count() == 12
    )


def test_vectors_are_assigned_using_centroids_from_start_of_batch(
    spark, odd, table, feed
):
    def job(stream, output):
        return vectors.update_centroids(stream, table("root_centroids"), output)

    vector_sums = unit([root["centroid"] for root in odd.rows("root_centroids")])
    counts = np.zeros(len(vector_sums), int)
    for is_second_batch in (False, True):
        feed.deliver(
            table("doc_vectors").filter((col("doc_id") > 2**38) == is_second_batch),
            job,
            crashing=is_second_batch,
        )
        points = [
            v
            for doc_id, v in odd.usable("doc_vectors").items()
            if (doc_id > 2**38) == is_second_batch
        ]
        assignments = distances(points, vector_sums).argmin(axis=1)
        np.add.at(vector_sums, assignments, points)
        np.add.at(counts, assignments, 1)
    rows = collect_rows(
        vectors.read_current_centroids(spark, feed.output).orderBy("root_id")
    )
    assert [row["absorbed"] for row in rows] == counts.tolist()
    assert np.allclose([row["total"] for row in rows], vector_sums)


def test_requests_are_answered_exactly_once_and_match_batch_search(
    spark, table, encoder, feed, folder
):
    documents_df = table("live_documents")
    requests_df = table("search_requests")
    index = index_documents(documents_df, encoder, folder)

    def job(stream, output):
        return searches.answer_requests(stream, index, documents_df, encoder, output)

    feed.deliver(requests_df.filter("request_id % 3 = 0"), job)
    feed.deliver(requests_df, job, crashing=True)
    feed.deliver(requests_df, job)
    actual_df = searches.read_answers(spark, feed.output)
    expected_df = semantic_search(
        index, documents_df, encoder, deduplicate_text_requests(requests_df)
    )
    assert_rows_equal(
        actual_df,
        collect_rows(expected_df.select(actual_df.columns)),
        "request_id rank",
    )


def test_late_request_updates_its_utc_hour_and_duplicate_is_ignored(
    spark, encoder, codebook, feed
):
    def job(stream, output):
        return searches.track_cluster_load(stream, encoder, codebook, output, nprobe=1)

    def make_requests_df(*minutes):
        rows = [
            (minute, START + timedelta(minutes=minute), "bal", None)
            for minute in minutes
        ]
        return spark.createDataFrame(rows, SCHEMAS["search_requests"])

    with setting(spark, "spark.sql.session.timeZone", "Asia/Kathmandu"):
        feed.deliver(make_requests_df(1, 60_000), job)
        feed.deliver(make_requests_df(1, 59), job, crashing=True)
    query_df = embed_queries(make_requests_df(1), encoder, encoder.manifest)
    probe = select_probes(query_df, codebook, 1).first()
    expected = [
        {"hour_start": START + timedelta(hours=hours), "cid_bucket": probe.cid_bucket}
        | {"probes": count, "requests": count, "clusters": 1}
        for hours, count in ((0, 2), (1000, 1))
    ]
    assert_rows_equal(
        searches.CLUSTER_LOAD.read(spark, feed.output), expected, "hour_start"
    )


def test_package_is_announced_once_when_last_file_arrives(spark, table, feed):
    objects_df = table("store_objects").filter(
        col("file_path").rlike("/r(0|35)/index/")
    )
    is_last_file = col("file_path").endswith("roots.parquet")
    is_manifest = col("file_path").endswith("index/manifest.json")
    feed.deliver(objects_df.filter(~is_last_file & ~is_manifest), uploads.watch_uploads)
    feed.deliver(objects_df.filter(is_manifest), uploads.watch_uploads)
    pending_df = uploads.read_readiness(spark, feed.output).select(
        "intact_files", "ready"
    )
    assert pending_df.collect() == [(3, False)] * 2
    assert uploads.read_announcements(spark, feed.output).count() == 0

    arrival_time = START + timedelta(days=900)
    feed.deliver(
        objects_df.filter(is_last_file).withColumn("modified_at", lit(arrival_time)),
        uploads.watch_uploads,
        True,
    )
    expected = [
        {"manifest_path": "busy/r0/index/manifest.json", "ready_at": arrival_time}
    ]
    assert_rows_equal(
        uploads.read_announcements(spark, feed.output), expected, "manifest_path"
    )
    readiness_df = uploads.read_readiness(spark, feed.output).select(
        "listed_files", "intact_files", "ready"
    )
    assert sorted(readiness_df.collect()) == [(4, 3, False), (4, 4, True)]


def test_upsert_table_compacts_parts_and_keeps_latest_rows(spark, feed):
    upsert_table = UpsertTable("latest", "key bigint, batch int", ["key"], fan_in=2)

    def job(stream, output):
        return commit_each_batch(
            stream, output, lambda df, *args: upsert_table.upsert(df, output, *args)
        )

    part_counts = []
    for batch in range(5):
        feed.deliver(
            spark.range(batch, 6).selectExpr("id AS key", f"{batch} AS batch"), job
        )
        part_counts.append(len(read_committed_state(feed.output)["latest"]))
    assert part_counts == [1, 1, 2, 1, 2]
    assert dict(upsert_table.read(spark, feed.output).collect()) == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 4,
    }
    lookup_df = upsert_table.read(spark, feed.output, spark.range(5, 6).toDF("key"))
    assert lookup_df.collect() == [(5, 4)]
    assert len({uri.split("/")[-2] for uri in lookup_df.inputFiles()}) == 1


def test_raises_when_output_is_ahead_of_checkpoint(spark, feed):
    storage.write_json(
        f"{feed.output}/batches/v000001/commit.json", {"batch-id": 7, "state": {}}
    )
    with pytest.raises(StreamingQueryException, match="has batch 7"):
        feed.deliver(
            spark.range(1),
            lambda stream, output: commit_each_batch(stream, output, lambda *_: {}),
        )
