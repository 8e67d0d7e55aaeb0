"""Compare built-in jobs that embed text with a brute-force reference encoder."""

from collections import Counter

import numpy as np

from nearlake.queries import documents, embeddings, indexes, quality, searches
from nearlake.queries.documents_sql import (
    DOCUMENT_TABLE,
    MERGED_DOCUMENTS,
    NUMBERED_ARTICLES,
    PLAIN_DOCUMENTS,
)
from tests.brute_force import (
    assert_rows_equal,
    assert_valid_clustering,
    check_hits,
    distances,
    encode,
    group_rows,
    top_k_nearest,
    select_fields,
    collect_rows,
)

# Token states are summed in single precision, which can move a distance by one rounding step.
VALUE_TOLERANCE = 1e-6
DISTANCE_TOLERANCE = 1.1e-6


def test_tokenize_documents(spark, tables):
    def build_expected(row):
        text = f"{row['title']}\n\n{row['text']}"
        ids = [tables.model.ids[token] for token in tables.model.tokens(text)]
        truncated = len(tables.model.all_tokens(text)) > 254
        return {
            "doc_id": row["doc_id"],
            "input_ids": ids,
            "tokens": len(ids),
            "truncated": truncated,
        }

    result = embeddings.tokenize_documents(spark, tables.folder)
    assert_rows_equal(result, map(build_expected, tables.documents.values()), "doc_id")


def test_embed_documents(spark, tables):
    expected = [
        {"doc_id": doc_id, "embedding": v}
        for doc_id, v in tables.document_vectors.items()
    ]
    assert_rows_equal(
        embeddings.embed_documents(spark, tables.folder),
        expected,
        "doc_id",
        VALUE_TOLERANCE,
    )


def test_embed_queries(spark, tables):
    expected = [
        {
            "request_id": request_id,
            "tokens": len(tables.model.tokens(row["query_text"])),
            "embedding": tables.request_vectors[request_id],
        }
        for request_id, row in tables.requests.items()
    ]
    assert_rows_equal(
        embeddings.embed_queries(spark, tables.folder),
        expected,
        "request_id",
        VALUE_TOLERANCE,
    )


def test_pool_token_states(spark, tables):
    def build_expected(row):
        num_tokens = len(tables.model.tokens(row["query_text"]))
        lengths = {"positions": -(-num_tokens // 8) * 8, "attended": num_tokens}
        return (
            select_fields(row, "request_id")
            | lengths
            | {"pooled": tables.model.pooled(row["query_text"])}
        )

    result = embeddings.pool_token_states(spark, tables.folder)
    assert_rows_equal(
        result,
        map(build_expected, tables.requests.values()),
        "request_id",
        VALUE_TOLERANCE,
    )


def test_token_budget_report(spark, tables):
    expected = []
    for edition, rows in group_rows(tables.sql(NUMBERED_ARTICLES), "edition").items():
        token_lists = [
            tables.model.all_tokens(f"{row['title']}\n\n{row['text']}") for row in rows
        ]
        expected.append(
            {
                "edition": edition,
                "documents": len(token_lists),
                "tokens": sum(map(len, token_lists)),
                "unknown_tokens": sum(tokens.count("[UNK]") for tokens in token_lists),
                "truncated_documents": sum(len(tokens) > 254 for tokens in token_lists),
                "lost_tokens": sum(len(tokens[254:]) for tokens in token_lists),
                "max_tokens": max(map(len, token_lists)),
            }
        )
    assert_rows_equal(
        embeddings.token_budget_report(spark, tables.folder), expected, "edition"
    )


def test_check_parity(spark, tables):
    def build_expected(row):
        recorded = np.array(row["recorded"] or [], float)
        error = None
        if len(recorded) == 384 and np.isfinite(recorded).all():
            error = np.abs(recorded - tables.model.embed(row["text"])).max()
        passed = error is not None and error <= row["max_absolute_error"]
        return {"probe_id": row["probe_id"], "max_error": error, "passed": passed}

    result = embeddings.check_parity(spark, tables.folder)
    assert_rows_equal(
        result,
        map(build_expected, tables.rows("parity_probes")),
        "probe_id",
        VALUE_TOLERANCE,
    )


def test_record_model_contract(spark, tables):
    result = embeddings.record_model_contract(spark, tables.folder)
    contract_fields = {
        "dimension": 384,
        "max_length": 256,
        "pooling": "attention-mask-mean",
        "normalized": True,
        "max_absolute_error": 0.002,
        "input_template": r"{title}\n\n{text}",
        "weights_sha256": result.first().weights_sha256,
    }
    expected = [
        {"item_id": row["item_id"], "probe_vector": tables.model.embed(row["text"])}
        | contract_fields
        for row in tables.rows("benchmark")
    ]
    assert_rows_equal(result, expected, "item_id", VALUE_TOLERANCE)
    assert all(value == round(value, 8) for value in result.first().probe_vector)


def test_describe_source(spark, tables):
    (row,) = collect_rows(documents.describe_source(spark, tables.folder))
    assert row.pop("files") > 0 and row.pop("bytes") > 0
    assert row == {
        "format_version": 1,
        "row_count": len(tables.documents),
        "row_group_rows": 128,
        "key_name": "doc_id",
        "key_type": "long",
        "column_names": ["doc_id", "page_id", "title", "text", "url"],
        "dimension": 384,
        "max_length": 256,
    }


def _is_unchanged(tables, row) -> bool:
    existing = tables.documents.get(row["doc_id"])
    return existing is not None and select_fields(
        existing, "title text"
    ) == select_fields(row, "title text")


def test_refresh_embeddings(spark, tables):
    merged = {row["doc_id"]: row for row in tables.sql(MERGED_DOCUMENTS)}
    expected = [
        {"doc_id": doc_id, "operation": "delete", "embedding": None}
        for doc_id in tables.documents.keys() - merged.keys()
    ] + [
        {
            "doc_id": doc_id,
            "operation": "replace" if doc_id in tables.documents else "insert",
            "embedding": tables.model.embed_document(row),
        }
        for doc_id, row in merged.items()
        if not _is_unchanged(tables, row)
    ]
    assert_rows_equal(
        embeddings.refresh_embeddings(spark, tables.folder),
        expected,
        "doc_id",
        VALUE_TOLERANCE,
    )


def test_refresh_index_matches_full_reindex(spark, tables):
    def build_expected(row):
        vector = tables.model.embed_document(row)
        old_vector = tables.document_vectors.get(row["doc_id"])
        leaf = tables.leaves_by_distance(vector)[0]
        return {
            "doc_id": row["doc_id"],
            "cid": leaf["cid"],
            "cid_bucket": leaf["root_id"],
            **select_fields(encode(vector), "lo scale"),
            "carried": _is_unchanged(tables, row),
            "previous_cid": (
                None
                if old_vector is None
                else tables.leaves_by_distance(old_vector)[0]["cid"]
            ),
        }

    result = indexes.refresh_index(spark, tables.folder)
    assert_rows_equal(
        result,
        map(build_expected, tables.sql(MERGED_DOCUMENTS)),
        "doc_id",
        VALUE_TOLERANCE,
    )


def test_build_dataset(spark, tables):
    result = indexes.build_dataset(spark, tables.folder)
    doc_rows = tables.sql(DOCUMENT_TABLE)
    vectors = {row["doc_id"]: tables.model.embed_document(row) for row in doc_rows}
    expected = [
        row | select_fields(encode(vectors[row["doc_id"]]), "lo scale")
        for row in doc_rows
    ]
    assert_rows_equal(
        result.drop("cid", "cid_bucket"), expected, "doc_id", VALUE_TOLERANCE
    )
    assert_valid_clustering(collect_rows(result), vectors)


def test_title_reachability(spark, tables):
    def build_expected(row):
        doc_vector = tables.document_vectors[row["doc_id"]]
        title_vector = tables.model.embed(row["title"])
        cid = tables.leaves_by_distance(doc_vector)[0]["cid"]
        rank = [leaf["cid"] for leaf in tables.leaves_by_distance(title_vector)].index(
            cid
        ) + 1
        probe = {"cid": cid, "probe_rank": rank, "reachable": rank <= 32}
        return (
            select_fields(row, "doc_id")
            | probe
            | {"title_distance": distances(doc_vector, title_vector)}
        )

    result = quality.title_reachability(spark, tables.folder)
    assert_rows_equal(
        result,
        map(build_expected, tables.documents.values()),
        "doc_id",
        DISTANCE_TOLERANCE,
    )


def test_semantic_search(spark, tables):
    hits = collect_rows(searches.semantic_search(spark, tables.folder))
    matches = check_hits(
        hits, tables.request_vectors, tables.document_vectors, "request_id doc_id"
    )
    assert np.mean(matches) >= 0.9
    for hit in hits:
        document = tables.documents[hit["doc_id"]]
        assert select_fields(hit, "title text url") == select_fields(
            document, "title text url"
        )


def test_search_published_release(spark, tables):
    hits = collect_rows(searches.search_published_release(spark, tables.folder))
    docs_by_id = {row["doc_id"]: row for row in tables.sql(DOCUMENT_TABLE)}
    vectors = {
        doc_id: tables.model.embed_document(row) for doc_id, row in docs_by_id.items()
    }
    assert (
        np.mean(check_hits(hits, tables.request_vectors, vectors, "request_id doc_id"))
        >= 0.9
    )
    assert all(docs_by_id[hit["doc_id"]].items() <= hit.items() for hit in hits)


def test_opened_document_ranks(spark, tables):
    hits = collect_rows(searches.semantic_search(spark, tables.folder))
    ranks = {(hit["request_id"], hit["doc_id"]): hit["rank"] for hit in hits}
    scores_by_day = {}
    for request_id, row in tables.requests.items():
        if None not in (row["requested_at"], row["opened_doc_id"]):
            rank = ranks.get((request_id, row["opened_doc_id"]), np.inf)
            scores_by_day.setdefault(row["requested_at"].date(), []).append(1 / rank)
    expected = [
        {
            "day": day,
            "requests": len(scores),
            "shown": np.count_nonzero(scores),
            "shown_first": scores.count(1),
            "mean_reciprocal_rank": np.mean(scores),
        }
        for day, scores in scores_by_day.items()
    ]
    assert_rows_equal(
        quality.opened_document_ranks(spark, tables.folder), expected, "day"
    )


def _exact_hits(
    tables, texts: list[str], corpus: list[dict], k: int
) -> list[list[dict]]:
    """Return the `k` nearest rows of `corpus` for each text, with rank and distance."""
    docs_by_id = {row["doc_id"]: row for row in corpus}
    vectors = [tables.model.embed_document(row) for row in corpus]
    return [
        [
            docs_by_id[doc_id] | {"rank": rank, "distance": dist}
            for rank, (doc_id, dist) in enumerate(
                top_k_nearest(dists, list(docs_by_id), k), 1
            )
        ]
        for dists in distances([tables.model.embed(text) for text in texts], vectors)
    ]


def test_search_plain_corpus(spark, tables):
    items = tables.rows("benchmark")
    exact_results = _exact_hits(
        tables, [item["text"] for item in items], tables.sql(PLAIN_DOCUMENTS), 5
    )
    expected = [
        select_fields(item | hit, "item_id rank doc_id distance title")
        for item, hits in zip(items, exact_results)
        for hit in hits
    ]
    assert_rows_equal(
        searches.search_plain_corpus(spark, tables.folder),
        expected,
        "item_id rank",
        DISTANCE_TOLERANCE,
    )


def _get_popular_searches(tables) -> tuple[list[dict], list[str]]:
    first_ids, counts = {}, Counter()
    for request_id, row in tables.requests.items():
        counts[
            first_ids.setdefault(tables.model.tokens(row["query_text"]), request_id)
        ] += 1
    popular = [
        {"search_id": search_id, "requests": count}
        for search_id, count in counts.most_common(100)
    ]
    return popular, [
        tables.requests[search["search_id"]]["query_text"] for search in popular
    ]


def test_precompute_popular_searches(spark, tables):
    popular, texts = _get_popular_searches(tables)
    exact_results = _exact_hits(tables, texts, tables.rows("live_documents"), 10)
    expected = [
        select_fields(search | hit, "search_id rank requests doc_id distance title url")
        for search, hits in zip(popular, exact_results)
        for hit in hits
    ]
    result = searches.precompute_popular_searches(spark, tables.folder)
    assert_rows_equal(result, expected, "search_id rank", DISTANCE_TOLERANCE)


def test_search_shift_after_refresh(spark, tables):
    (popular, texts), merged = _get_popular_searches(tables), tables.sql(
        MERGED_DOCUMENTS
    )
    merged_ids = {row["doc_id"] for row in merged}

    def build_expected(search, old_hits, new_hits):
        old_ids, new_ids = (
            [hit["doc_id"] for hit in hits] for hits in (old_hits, new_hits)
        )
        return search | {
            "shared_hits": len(set(old_ids) & set(new_ids)),
            "old_top_doc_id": old_ids[0],
            "new_top_doc_id": new_ids[0],
            "deleted_hits": len(set(old_ids) - merged_ids),
            "inserted_hits": len(set(new_ids) - tables.documents.keys()),
        }

    exact_results = (
        _exact_hits(tables, texts, rows, 10)
        for rows in (tables.rows("live_documents"), merged)
    )
    result = searches.search_shift_after_refresh(spark, tables.folder)
    assert_rows_equal(result, map(build_expected, popular, *exact_results), "search_id")
