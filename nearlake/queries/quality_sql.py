"""DuckDB reference queries used by the tests to verify the quality jobs."""

from nearlake.queries.indexes_sql import DECODED_POSTINGS
from nearlake.queries.searches_sql import (
    CODED_DISTANCE,
    EVALUATION_LEAVES,
    EVALUATION_UNIT_VECTORS,
    PROBES,
    EXACT_HITS,
)

# All (evaluation query, posting) pairs, with the leaf's probe rank and a ground-truth flag.
_PAIRS = f"""
    SELECT query_id, doc_id, place AS depth, {CODED_DISTANCE} AS coded, rank IS NOT NULL AS is_true
    FROM ({EVALUATION_LEAVES})
    JOIN ({DECODED_POSTINGS}) USING (cid)
    JOIN ({EVALUATION_UNIT_VECTORS}) q USING (query_id)
    LEFT JOIN ({EXACT_HITS}) USING (query_id, doc_id)"""

RECALL_BY_NPROBE = f"""
    WITH pairs AS MATERIALIZED ({_PAIRS})
    SELECT nprobe,
        count(*) FILTER (is_true) AS true_pairs,
        count(*) FILTER (is_true AND probed) AS reachable,
        count(*) FILTER (is_true AND probed AND place <= 10) AS found,
        found / true_pairs AS recall,
        count(*) FILTER (probed) / count(DISTINCT query_id) AS mean_candidates
    FROM (
        SELECT *, depth <= nprobe AS probed,
            row_number() OVER (PARTITION BY nprobe, query_id, probed ORDER BY coded, doc_id)
                AS place
        FROM pairs, (SELECT (2 ** range)::INT AS nprobe FROM range(11))
    )
    GROUP BY nprobe"""

NPROBE_BY_TARGET = f"""
    WITH depths AS (
        SELECT depth, count(*) FILTER (is_true) AS hits, count(*) AS scanned
        FROM ({_PAIRS})
        GROUP BY ALL
    ), curve AS (
        SELECT depth, sum(hits) OVER (ORDER BY depth) AS reached, sum(hits) OVER () AS total,
            sum(scanned) OVER (ORDER BY depth) / sum(scanned) OVER () AS scanned_share
        FROM depths
    )
    SELECT target_percent, min(depth) AS nprobe, min(reached / total) AS reached,
        min(scanned_share) AS scanned_share
    FROM curve
    JOIN (SELECT unnest([50, 80, 90, 95, 99, 100]) AS target_percent)
        ON 100 * reached >= target_percent * total
    GROUP BY ALL"""

READ_COSTS = f"""
    WITH stored AS (
        SELECT cid, cid_bucket AS bucket, count(*) AS size, row_number() OVER (ORDER BY cid) AS slot
        FROM ({DECODED_POSTINGS})
        GROUP BY cid, cid_bucket
    )
    SELECT query_id,
        count(size)::INT AS clusters,
        count(DISTINCT bucket)::INT AS buckets,
        (count(DISTINCT (bucket, run)) FILTER (size > 0))::INT AS read_ranges,
        coalesce(sum(size), 0)::BIGINT AS postings,
        384 * postings AS code_bytes,
        coalesce(max(size), 0) AS largest_cluster
    FROM (
        SELECT *, slot - row_number() OVER (PARTITION BY query_id ORDER BY slot) AS run
        FROM ({PROBES}) LEFT JOIN stored USING (cid)
    )
    GROUP BY query_id"""
