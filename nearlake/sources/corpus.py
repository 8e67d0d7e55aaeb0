"""Read a multi-file Parquet dump with deterministic row ordinals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    substr,
    substring,
    url_decode,
    when,
)

from nearlake import storage
from nearlake.errors import CheckFailed
from nearlake.functions.batches import ColumnLike
from nearlake.operators.checks import require_empty
from nearlake.operators.joins import lookup_join
from nearlake.operators.ordering import running_total
from nearlake.runtime import cached, qualify_path
from nearlake.sources.files import file_digest, parquet_footer, create_paths_df

CORPUS_COLUMNS = ("id", "title", "url", "text")

_MAX_BROADCAST_FILES = 500_000


def scan_corpus(
    spark: SparkSession, folder: str, columns: Sequence[str] = CORPUS_COLUMNS
) -> DataFrame:
    """Read the string `columns` of every file under `folder` and add each row's position.

    ``shard`` is the file's relative path, or NAME for a file in a ``shard=NAME`` directory.
    ``row_in_shard`` is the row index within the file; ``ordinal`` spans all shards in name order.
    Positions come from Parquet footers and row indexes, which avoids sorting or shuffling the rows.
    """
    schema = ", ".join(f"`{name}` string" for name in columns)
    corpus_df = (
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    )
    uris = corpus_df.inputFiles()
    if not uris:
        raise CheckFailed(f"{folder} holds no dump files")

    shard_offsets = _get_shard_offsets(create_paths_df(spark, uris), folder, columns)
    indexed_df = corpus_df.select(
        *columns,
        _strip_scheme("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("row_in_shard"),
    )
    if len(uris) <= _MAX_BROADCAST_FILES:
        joined = indexed_df.join(broadcast(shard_offsets), "_file", "left")
    else:
        joined = lookup_join(indexed_df, shard_offsets, ["_file"], "left")
    offset = coalesce(
        "_start", raise_error(concat(lit("unlisted dump file "), "_file"))
    )
    ordinal = (offset + col("row_in_shard")).alias("ordinal")
    return joined.select(ordinal, "shard", "row_in_shard", *columns)


def _get_shard_offsets(
    paths_df: DataFrame, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Return each file's shard and starting ordinal, validating that its schema has `columns`."""
    rel_path = substr(_percent_decode("_file"), lit(len(storage.absolute(folder)) + 2))
    shard_name = regexp_extract(rel_path, "^shard=([^/]+)/[^/]+$", 1)
    footers = paths_df.select(
        _strip_scheme("path").alias("_file"),
        parquet_footer(_percent_decode("path")).alias("footer"),
    )
    shard = (
        when(shard_name != "", _percent_decode(shard_name))
        .otherwise(rel_path)
        .alias("shard")
    )
    with cached(
        footers.select("_file", shard, "footer.rows", "footer.columns")
    ) as shards:
        missing_columns = array_except(lit(list(columns)), "columns")
        missing_by_shard = shards.select("shard", missing_columns.alias("lacks"))
        require_empty(
            missing_by_shard.filter(size("lacks") > 0), "dump files lack columns"
        )
        offsets = running_total(
            shards.drop("columns"), ["shard", "_file"], "rows", "_start"
        )
    return offsets.drop("rows")


def _strip_scheme(uri: ColumnLike) -> Column:
    return regexp_replace(uri, "^[^/]*(//[^/]*)?", "")


def _percent_decode(text: ColumnLike) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def get_dump_provenance(
    path: str, repository: str | None = None, revision: str | None = None
) -> dict[str, str]:
    """Return a dump's repository and revision. The repository defaults to the dump's path.

    If `revision` is omitted, it is computed on the executors by hashing file contents and relative
    paths, so it does not depend on the dump's location or modification times.
    """
    if revision is None:
        spark = SparkSession.active()
        path = qualify_path(spark, path)
        name = substr("path", lit(len(storage.join(path, "")) + 1))
        digest = sha2(concat_ws(" ", name, file_digest("path")["sha256"]), 256).alias(
            "entry"
        )
        # Summing the hash chunks is independent of task order and avoids collecting every hash.
        chunks = (conv(substring("entry", pos, 16), 16, 10) for pos in (1, 17, 33, 49))
        digests_df = create_paths_df(spark, list(storage.list_data_files(path))).select(
            digest
        )
        sums = digests_df.agg(
            *(F.sum(chunk.cast("decimal(28)")) for chunk in chunks)
        ).first()
        revision = storage.digest(f"{total} ".encode() for total in sums)["sha256"]
    return {"repository": repository or path, "revision": revision}
