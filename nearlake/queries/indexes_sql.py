"""DuckDB reference queries used by the tests to verify the index jobs."""

from nearlake.queries.clusters_sql import NEAREST_LEAVES
from nearlake.queries.vectors_sql import QUANTIZED_VECTORS

DECODED_POSTINGS = f"""
    SELECT doc_id, cid, cid_bucket, lo, scale, code, decoded
    FROM ({NEAREST_LEAVES}) JOIN ({QUANTIZED_VECTORS}) USING (doc_id)"""

POSTINGS_BY_FOLDER = f"""
    SELECT * EXCLUDE (decoded), printf('cid_bucket=%06d', cid_bucket) AS folder
    FROM ({DECODED_POSTINGS})"""
