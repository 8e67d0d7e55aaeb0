"""Write a standalone codebook as two tables that use the index package schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from nearlake import storage
from nearlake.errors import CheckFailed
from nearlake.functions.lvq import lvq8_encode
from nearlake.models.codebook import MAX_LEAVES
from nearlake.runtime import collect_bounded
from nearlake.sources.tables import write_table


def write_centroids(
    roots: DataFrame, leaves: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write full-precision root centroids with their leaf ranges, and LVQ8-encoded leaf centroids.

    Returns both stored tables. Raises before writing if the leaf ranges of two roots overlap.
    """
    ranges_df = leaves.groupBy("root_id").agg(
        F.min("cid").alias("cid_begin"), (F.max("cid") + 1).alias("cid_end")
    )
    ranges = collect_bounded(ranges_df, MAX_LEAVES, "the list of roots").sort_by(
        "cid_begin"
    )
    overlaps = ranges["cid_begin"].to_numpy()[1:] < ranges["cid_end"].to_numpy()[:-1]
    if overlaps.any():
        overlapping_ids = ranges["root_id"].slice(overlaps.argmax(), 2).to_pylist()
        raise CheckFailed(f"the leaf ranges of roots {overlapping_ids} overlap")

    joined = roots.join(
        broadcast(roots.sparkSession.createDataFrame(ranges)), "root_id", "left"
    )
    encoded = leaves.withColumns(
        {"cid_bucket": col("root_id"), "_code": lvq8_encode("centroid")}
    )
    return (
        write_table(
            joined.select("root_id", "cid_begin", "cid_end", "centroid"),
            storage.join(folder, "roots.parquet"),
        ),
        write_table(
            encoded.select("cid", "cid_bucket", "_code.*"),
            storage.join(folder, "centroids.parquet"),
        ),
    )
