"""DuckDB reference queries used by the tests to verify the search jobs."""

from nearlake.queries.clusters_sql import (
    DOCUMENT_UNIT_VECTORS,
    LEAF_UNIT_VECTORS,
    ROOT_UNIT_VECTORS,
    cosine_distance,
    ranked,
)
from nearlake.queries.indexes_sql import DECODED_POSTINGS
from nearlake.queries.vectors_sql import QUANTIZED_VECTORS, select_valid_normalized

QUERY_UNIT_VECTORS = select_valid_normalized("query_vectors")
EVALUATION_UNIT_VECTORS = select_valid_normalized("eval_queries")

QUERY_LEAVES = ranked(QUERY_UNIT_VECTORS, "query_id", LEAF_UNIT_VECTORS, "cid, root_id")
EVALUATION_LEAVES = ranked(
    EVALUATION_UNIT_VECTORS, "query_id", LEAF_UNIT_VECTORS, "cid, root_id"
)

CODED_DISTANCE = "round(list_distance(q.v, decoded) ** 2 / 2, 6)"


def _top_k_sql(candidates_sql: str, k: int) -> str:
    return f"""
        SELECT query_id,
            row_number() OVER (PARTITION BY query_id ORDER BY distance, doc_id)::INT AS rank,
            * EXCLUDE (query_id)
        FROM ({candidates_sql})
        QUALIFY rank <= {k}"""


EXACT_HITS = f"""
    SELECT query_id, place AS rank, doc_id, distance
    FROM ({ranked(EVALUATION_UNIT_VECTORS, "query_id", DOCUMENT_UNIT_VECTORS, "doc_id")})
    WHERE place <= 10"""

QUANTIZED_HITS = _top_k_sql(
    f"""
    SELECT query_id, doc_id, {CODED_DISTANCE} AS distance
    FROM ({EVALUATION_UNIT_VECTORS}) q, ({QUANTIZED_VECTORS})""",
    10,
)

PROBES = f"""
    SELECT query_id, place AS probe_rank, cid, root_id AS cid_bucket, distance
    FROM ({QUERY_LEAVES})
    WHERE place <= 32"""

ROUTED_PROBES = f"""
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY l.place)::INT AS probe_rank,
        cid, root_id AS cid_bucket, l.distance, l.place <= 32 AS in_flat_probes
    FROM ({QUERY_LEAVES}) l
    JOIN ({ranked(QUERY_UNIT_VECTORS, "query_id", ROOT_UNIT_VECTORS, "root_id")}) r USING (query_id, root_id)
    WHERE r.place <= 4
    QUALIFY probe_rank <= 32"""

PROBED_POSTINGS = f"""
    SELECT doc_id, cid, cid_bucket, lo, scale, code, queries
    FROM ({DECODED_POSTINGS})
    JOIN (
        SELECT cid, count(*) AS queries FROM ({EVALUATION_LEAVES}) WHERE place <= 2 GROUP BY ALL
    ) USING (cid)"""

_PROBED_CANDIDATES = f"""
    SELECT query_id, doc_id, {CODED_DISTANCE} AS distance
    FROM ({PROBES})
    JOIN ({DECODED_POSTINGS}) USING (cid)
    JOIN ({QUERY_UNIT_VECTORS}) q USING (query_id)"""

PROBED_HITS = _top_k_sql(_PROBED_CANDIDATES, 10)

RERANKED_HITS = _top_k_sql(
    f"""
    SELECT query_id, doc_id, {cosine_distance("q.v", "d.v")} AS distance, rank AS coded_rank
    FROM ({_top_k_sql(_PROBED_CANDIDATES, 40)})
    JOIN ({QUERY_UNIT_VECTORS}) q USING (query_id)
    JOIN ({DOCUMENT_UNIT_VECTORS}) d USING (doc_id)""",
    10,
)

ADAPTIVE_PROBE_HITS = _top_k_sql(
    f"""
    WITH postings AS ({DECODED_POSTINGS}), leaves AS (
        SELECT query_id, cid, place, sum(size) OVER (PARTITION BY query_id ORDER BY place) AS held
        FROM ({QUERY_LEAVES})
        LEFT JOIN (SELECT cid, count(*) AS size FROM postings GROUP BY ALL) USING (cid)
    ), widths AS (
        SELECT query_id,
            coalesce(min(place) FILTER (held >= 50 AND bit_count(place) = 1), max(place)) AS probes
        FROM leaves
        GROUP BY ALL
    )
    SELECT query_id, doc_id, {CODED_DISTANCE} AS distance, probes
    FROM leaves
    JOIN widths USING (query_id)
    JOIN postings USING (cid)
    JOIN ({QUERY_UNIT_VECTORS}) q USING (query_id)
    WHERE place <= probes""",
    10,
)
