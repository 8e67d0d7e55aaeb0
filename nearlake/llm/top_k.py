"""Exact top-k search by inner product, for a table of queries against a table of vectors.

Vectors are partitioned into size-bounded pages, each a vector-approximation file, and queries are
partitioned into blocks. Each task processes a *tile* of a few pages and a few blocks, and emits
only the top k hits per query. Every (block, page) pair belongs to exactly one tile.
"""

import io
import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from nearlake.errors import InvalidOptionError, require_positive
from nearlake.llm.va_file import ApproximationFile, Hits, search_pages
from nearlake.operators.ordering import top_k
from nearlake.runtime import ship_library

BLOCK_COMPONENTS = 1 << 20

_MIN_BLOCK_ROWS = 1024
_TILE_SIDE = 8
_TILES_PER_CORE = 4
# Serialization dtypes for signed integers and floats, narrowest first. Computation uses the last.
_WIDTHS = {"i": (np.int8, np.int16, np.int32, np.int64), "f": (np.float32, np.float64)}


def is_finite_vector(vector: str) -> Column:
    """Check that a vector is not null and has no null, NaN or infinite component."""
    return forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to matrix rows, padding shorter vectors with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _downcast(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        copies = (values.astype(dtype) for dtype in _WIDTHS.get(values.dtype.kind, ()))
        return next((copy for copy in copies if np.array_equal(copy, values)), values)


def _pack_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize arrays to bytes, downcasting each to the narrowest lossless dtype."""
    buffer = io.BytesIO()
    np.savez(buffer, *map(_downcast, arrays))
    return buffer.getvalue()


def _unpack_arrays(content: pa.BinaryScalar) -> list[np.ndarray]:
    arrays = np.load(io.BytesIO(content.as_py())).values()
    return [
        array.astype(_WIDTHS.get(array.dtype.kind, [array.dtype])[-1])
        for array in arrays
    ]


def _blocks(
    df: DataFrame,
    build_arrays: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
    block_components: int,
) -> tuple[DataFrame, int]:
    """Hash-partition rows into blocks and serialize each block's `build_arrays` output as a row."""
    num_rows, num_dims = df.agg(count("*"), F.max(size("vector"))).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_blocks = math.ceil(num_rows * (num_dims or 1) / block_components)
    num_blocks = max(1, min_blocks, min(cores, num_rows // _MIN_BLOCK_ROWS))

    def pack_block(key: tuple, table: pa.Table) -> pa.Table:
        content = _pack_arrays(
            build_arrays(table["id"].to_numpy(), _to_padded_matrix(table["vector"]))
        )
        return pa.table({"number": [key[0].as_py()], "content": [content]})

    ship_library()
    bucketed_df = df.withColumn(
        "number", pmod(xxhash64("id", "vector"), lit(num_blocks))
    )
    return (
        bucketed_df.groupBy("number").applyInArrow(
            pack_block, "number bigint, content binary"
        ),
        num_blocks,
    )


def _cogroup_tiles(
    pages: DataFrame, num_pages: int, blocks: DataFrame, num_blocks: int
) -> PandasCogroupedOps:
    """Bucket pages and query blocks, then cogroup them into one tile per pair of buckets."""
    target_tiles = _TILES_PER_CORE * pages.sparkSession.sparkContext.defaultParallelism
    num_block_buckets = math.ceil(num_blocks / _TILE_SIDE)
    num_page_buckets = max(
        math.ceil(num_pages / _TILE_SIDE),
        min(num_pages, target_tiles // num_block_buckets),
    )

    def group_by_tile(
        df: DataFrame, first_tile: Column, num_tiles: int, step: int
    ) -> GroupedData:
        tile_ids = sequence(
            first_tile, first_tile + (num_tiles - 1) * step, lit(step)
        ).cast("array<int>")
        replicated_df = df.select(explode(tile_ids).alias("tile"), "content")
        return replicated_df.repartitionById(
            num_page_buckets * num_block_buckets, "tile"
        ).groupBy("tile")

    page_bucket = col("number") % num_page_buckets
    block_bucket = col("number") % num_block_buckets
    return group_by_tile(
        pages, page_bucket * num_block_buckets, num_block_buckets, 1
    ).cogroup(group_by_tile(blocks, block_bucket, num_page_buckets, num_block_buckets))


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector_col: str = "embedding",
    *,
    skip_own: bool = False,
    bits: int = 6,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top `k` inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables need an integer `key` and an array `vector_col`; other columns are not read. Scores
    are exact integers if both arrays hold integers, otherwise doubles. Ties go to the smaller key.
    With `skip_own`, vectors with the query's own key are excluded. Each dimension is quantized into
    ``2 ** bits`` cells.

    Rows with a null key, a null vector, or a null or non-finite component are dropped. Missing
    trailing components count as 0. Vectors are not deduplicated, queries with the same key share
    one ranking, and an empty table produces no rows.
    """
    require_positive(k=k, block_components=block_components)
    if not 1 <= bits <= 8:
        raise InvalidOptionError(f"bits must be from 1 to 8, got {bits}")
    element_types = [
        df.schema[vector_col].dataType.elementType for df in (vectors, queries)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        return df.where(col(key).isNotNull() & is_finite_vector(vector_col)).select(
            col(key).cast("bigint").alias("id"),
            col(vector_col).cast(f"array<{numeric_type}>").alias("vector"),
        )

    def build_va_file(ids, matrix):
        return ApproximationFile.build(ids, matrix, bits)

    def search_block(tile_pages: pa.Table, block: pa.BinaryScalar) -> Hits:
        query_ids, query_vectors = _unpack_arrays(block)
        va_files = (
            ApproximationFile(*_unpack_arrays(page)) for page in tile_pages["content"]
        )
        hits = search_pages(va_files, query_vectors, k, query_ids if skip_own else None)
        return hits._replace(queries=query_ids[hits.queries])

    def search_tile(tile_pages: pa.Table, tile_blocks: pa.Table) -> pa.Table:
        if tile_pages.num_rows == 0 or tile_blocks.num_rows == 0:
            return pa.table({})
        hits = Hits.joined(
            search_block(tile_pages, block) for block in tile_blocks["content"]
        )
        return pa.table(
            {"query_id": hits.queries, "vec_id": hits.ids, "score": hits.scores}
        )

    pages, num_pages = _blocks(
        select_valid_vectors(vectors), build_va_file, block_components
    )
    blocks, num_blocks = _blocks(
        select_valid_vectors(queries), lambda *arrays: arrays, block_components
    )
    tiles = _cogroup_tiles(pages, num_pages, blocks, num_blocks)
    hits_df = tiles.applyInArrow(
        search_tile, f"query_id bigint, vec_id bigint, score {numeric_type}"
    )
    ranked_df = top_k(hits_df, k, ["query_id"], [desc("score"), "vec_id"])
    return ranked_df.select("query_id", "rank", "vec_id", "score")
