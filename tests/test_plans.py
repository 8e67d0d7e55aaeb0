"""Check the physical plan properties that determine how jobs scale to large tables."""

import re
from collections import Counter

import pytest

from nearlake.queries import (
    clusters,
    documents,
    embeddings,
    quality,
    searches,
    store,
    vectors,
)
from tests.helpers import get_query_plan


@pytest.mark.parametrize(
    "job",
    [
        documents.lead_paragraphs,
        vectors.lvq8_encode,
        clusters.assign_clusters,
        searches.select_probes,
        searches.route_through_roots,
        store.describe_files,
        store.audit_manifest_layout,
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, odd, capsys, job):
    assert "Exchange" not in get_query_plan(job(spark, odd.folder), capsys)


@pytest.mark.parametrize(
    "job, calls",
    [
        (embeddings.tokenize_documents, {"tokenize": 1}),
        (embeddings.token_budget_report, {"tokenize": 1}),
        (embeddings.pool_token_states, {"tokenize": 1, "pool": 1}),
        (quality.search_read_cost, {"find_leaf": 1, "choose_probes": 1}),
        (quality.title_reachability, {"embed": 2, "find_leaf": 1, "find_rank": 1}),
    ],
)
def test_expensive_udfs_use_arrow_and_are_not_recomputed(
    spark, odd, capsys, job, calls
):
    plan = get_query_plan(job(spark, odd.folder), capsys)
    assert Counter(re.findall(rf"\b({'|'.join(calls)})\(", plan)) == calls
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoop", plan)


def test_scans_prune_unused_columns(spark, odd, capsys):
    plan = get_query_plan(searches.exact_search(spark, odd.folder), capsys)
    assert "ReadSchema: struct<doc_id:bigint,embedding:array<float>>" in plan
    assert "sha2" not in get_query_plan(
        store.storage_summary(spark, odd.folder), capsys
    )


def test_manifest_audit_pushes_down_path_filter_and_parses_json_once(
    spark, odd, capsys
):
    plan = get_query_plan(store.audit_manifest_layout(spark, odd.folder), capsys)
    assert (
        "StringEndsWith(file_path,/manifest.json)" in plan
        and plan.count("parseJson") == 1
    )
