"""DuckDB reference queries used by the tests to verify the codebook jobs."""

from nearlake.queries.vectors_sql import (
    select_normalized,
    select_valid_normalized,
    with_quantization,
)

DOCUMENT_UNIT_VECTORS = select_valid_normalized("doc_vectors")
LEAF_UNIT_VECTORS = select_normalized("leaf_centroids", "centroid")
ROOT_UNIT_VECTORS = select_normalized("root_centroids", "centroid")


def cosine_distance(left: str, right: str) -> str:
    return f"round(greatest(1 - list_dot_product({left}, {right}), 0), 6)"


def ranked(vectors_sql: str, key: str, centroids_sql: str, centroid_keys: str) -> str:
    """Build SQL for all vector-centroid pairs, with ``distance`` and per-vector rank ``place``."""
    return f"""
        SELECT *,
            row_number() OVER (PARTITION BY {key} ORDER BY distance, {centroid_keys})::INT AS place
        FROM (
            SELECT {key}, {centroid_keys}, {cosine_distance("u.v", "c.v")} AS distance
            FROM ({vectors_sql}) u, ({centroids_sql}) c
        )"""


NEAREST_LEAVES = f"""
    SELECT doc_id, cid, root_id AS cid_bucket, distance
    FROM ({ranked(DOCUMENT_UNIT_VECTORS, "doc_id", LEAF_UNIT_VECTORS, "cid, root_id")})
    WHERE place = 1"""

LEAF_QUOTAS = f"""
    WITH roots AS (
        SELECT root_id, count(*) AS members
        FROM ({ranked(DOCUMENT_UNIT_VECTORS, "doc_id", ROOT_UNIT_VECTORS, "root_id")})
        WHERE place = 1
        GROUP BY ALL
    ), totals AS (
        SELECT greatest(least(4096, (sum(members) + 23) // 24) - count(*), 0) AS spare,
            greatest(sum(members - 1), 1) AS weight
        FROM roots
    ), shares AS (
        SELECT *, spare * (members - 1) // weight AS whole, spare * (members - 1) % weight AS rest
        FROM roots, totals
    ), quotas AS (
        SELECT root_id, members, (
            1 + whole
            + (row_number() OVER (ORDER BY rest DESC, root_id) <= spare - sum(whole) OVER ())::INT
        )::BIGINT AS leaves
        FROM shares
    )
    SELECT *,
        (sum(leaves) OVER (ORDER BY root_id) - leaves)::BIGINT AS cid_begin,
        (sum(leaves) OVER (ORDER BY root_id))::BIGINT AS cid_end
    FROM quotas"""

CODED_LEAVES = f"""
    SELECT cid, root_id AS cid_bucket,
        min(cid) OVER (PARTITION BY root_id) AS cid_begin,
        max(cid) OVER (PARTITION BY root_id) + 1 AS cid_end,
        lo, scale, code
    FROM ({with_quantization(LEAF_UNIT_VECTORS)})"""

CLUSTER_HEALTH = f"""
    WITH assigned AS ({NEAREST_LEAVES}), measures AS (
        SELECT cid, count(*) AS members, avg(distance) AS mean_distance,
            max(distance) AS max_distance, first(doc_id ORDER BY distance, doc_id) AS doc_id
        FROM assigned
        GROUP BY ALL
    ), totals AS (
        SELECT cid, list(total ORDER BY place) AS total
        FROM (
            SELECT cid, place, sum(x) AS total
            FROM (
                SELECT cid, unnest(v) AS x, generate_subscripts(v, 1) AS place
                FROM assigned JOIN ({DOCUMENT_UNIT_VECTORS}) USING (doc_id)
            )
            GROUP BY ALL
        )
        GROUP BY ALL
        HAVING bool_or(total != 0)
    )
    SELECT cid, root_id AS cid_bucket, coalesce(members, 0) AS members,
        coalesce(members, 0) / avg(coalesce(members, 0)) OVER () AS load_factor,
        mean_distance, max_distance,
        if(t.v IS NULL, NULL, {cosine_distance("l.v", "t.v")}) AS drift,
        doc_id AS exemplar_doc_id, title AS exemplar_title
    FROM ({LEAF_UNIT_VECTORS}) l
    LEFT JOIN measures USING (cid)
    LEFT JOIN ({select_normalized("totals", "total")}) t USING (cid)
    LEFT JOIN live_documents USING (doc_id)"""
