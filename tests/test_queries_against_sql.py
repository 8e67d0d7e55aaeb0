"""Compare built-in jobs row by row with their equivalent SQL queries in DuckDB."""

import pytest

from nearlake.queries import (
    clusters,
    clusters_sql,
    documents,
    documents_sql,
    indexes,
    indexes_sql,
    quality,
    quality_sql,
    searches,
    searches_sql,
    store,
    store_sql,
    vectors,
    vectors_sql,
)
from tests.brute_force import assert_rows_equal

CASES = [
    (documents.lead_paragraphs, documents_sql.LEAD_PARAGRAPHS, "source_order"),
    (
        documents.audit_article_intake,
        documents_sql.ARTICLE_INGESTION_AUDIT,
        "edition verdict",
    ),
    (documents.build_documents, documents_sql.DOCUMENT_TABLE, "doc_id"),
    (documents.build_first_documents, documents_sql.FIRST_DOCUMENTS, "doc_id"),
    (documents.merge_article_changes, documents_sql.MERGED_DOCUMENTS, "doc_id"),
    (documents.lookup_documents, documents_sql.OPENED_DOCUMENTS, "request_id"),
    (documents.reconcile_stages, documents_sql.STAGE_MISMATCHES, "doc_id"),
    (vectors.check_vectors, vectors_sql.VECTOR_VERDICTS, "edition verdict"),
    (vectors.register_vectors, vectors_sql.UNIT_VECTORS, "doc_id"),
    (vectors.lvq8_encode, vectors_sql.LVQ8_CODES, "doc_id"),
    (vectors.lvq8_error_report, vectors_sql.LVQ8_ERRORS, "edition"),
    (clusters.assign_clusters, clusters_sql.NEAREST_LEAVES, "doc_id"),
    (clusters.allocate_leaf_quotas, clusters_sql.LEAF_QUOTAS, "root_id"),
    (clusters.write_centroids, clusters_sql.CODED_LEAVES, "cid"),
    (clusters.cluster_health, clusters_sql.CLUSTER_HEALTH, "cid"),
    (indexes.write_postings, indexes_sql.POSTINGS_BY_FOLDER, "doc_id"),
    (searches.exact_search, searches_sql.EXACT_HITS, "query_id rank"),
    (searches.lvq_full_scan, searches_sql.QUANTIZED_HITS, "query_id rank"),
    (searches.select_probes, searches_sql.PROBES, "query_id probe_rank"),
    (searches.route_through_roots, searches_sql.ROUTED_PROBES, "query_id probe_rank"),
    (searches.scan_postings, searches_sql.PROBED_POSTINGS, "doc_id"),
    (searches.probe_search, searches_sql.PROBED_HITS, "query_id rank"),
    (searches.rerank_search, searches_sql.RERANKED_HITS, "query_id rank"),
    (searches.widening_search, searches_sql.ADAPTIVE_PROBE_HITS, "query_id rank"),
    (quality.recall_by_nprobe, quality_sql.RECALL_BY_NPROBE, "nprobe"),
    (quality.tune_nprobe, quality_sql.NPROBE_BY_TARGET, "target_percent"),
    (quality.search_read_cost, quality_sql.READ_COSTS, "query_id"),
    (store.describe_files, store_sql.FILE_DIGESTS, "site release_name relative_path"),
    (store.storage_summary, store_sql.RELEASE_SIZES, "site release_name"),
    (store.diff_releases, store_sql.RELEASE_DIFFERENCES, "site release_name"),
    (
        store.check_release_compatibility,
        store_sql.RELEASE_COMPATIBILITY,
        "site release_name",
    ),
    (store.find_indexes, store_sql.PACKAGE_CATALOG, "manifest_path"),
    (store.reuse_cached_index, store_sql.REUSE_DECISIONS, "site"),
    (
        store.verify_package_files,
        store_sql.PACKAGE_FILE_STATUS,
        "manifest_path relative_path",
    ),
    (store.audit_manifest_layout, store_sql.MANIFEST_LAYOUT, "manifest_path"),
    (store.publish_packages, store_sql.PUBLISHED_FILES, "manifest_path relative_path"),
]


@pytest.mark.parametrize(
    "job, sql, key", CASES, ids=[case[0].__name__ for case in CASES]
)
def test_job_matches_reference_sql(spark, tables, job, sql, key):
    assert_rows_equal(job(spark, tables.folder), tables.sql(sql), key)


def test_validate_indexes_matches_reference_sql(spark, tables):
    checks_df = store.validate_indexes(spark, tables.folder)
    expected = tables.sql(store_sql.SETTINGS_CHECKS)
    assert_rows_equal(checks_df.drop("found"), expected, "manifest_path check_name")
    metric_df = (
        checks_df.filter("passed AND check_name = 'metric'").select("found").distinct()
    )
    assert_rows_equal(metric_df, [{"found": '"cosine"'}], "found")
