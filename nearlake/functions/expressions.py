"""General helpers for building expressions."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    expr,
    from_json,
    get,
    inline,
    lit,
    nullif,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from nearlake.functions.batches import ColumnLike, column


def pushdown_barrier(**columns: Column) -> Column:
    """Project expensive `columns` so that downstream filters do not recompute them.

    Spark pushes filters, including those inferred from joins, below a plain projection by
    duplicating its expressions. It cannot do that for generator output, so the columns are wrapped
    in a generator that yields exactly one row.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def constant_array(values: Sequence | np.ndarray, element_type: str) -> Column:
    """Build an array literal of any length without a JVM call per element."""
    values_json = json.dumps(
        values.tolist() if isinstance(values, np.ndarray) else list(values)
    )
    return from_json(lit(values_json), f"array<{element_type}>")


def constant_at(
    values: Sequence | np.ndarray, element_type: str, position: ColumnLike
) -> Column:
    """Return ``values[position]`` as a Column."""
    return get(constant_array(values, element_type), position)


def index_of(names: Sequence[str], name: ColumnLike) -> Column:
    """Return the zero-based index of `name` in `names`, or null if it is not found."""
    position = array_position(constant_array(names, "string"), column(name))
    return (nullif(position, lit(0)) - 1).cast("int")


def is_in(col_name: str, integers: Sequence[int] | np.ndarray) -> Column:
    """Build ``col_name IN (...)`` in one JVM call; Parquet scans use it to skip row groups."""
    if len(integers) == 0:
        return lit(False)
    return expr(f"`{col_name}` IN ({', '.join(str(int(value)) for value in integers)})")


def in_covering_ranges(
    col_name: str, integers: np.ndarray, max_ranges: int = 64
) -> Column:
    """Build a filter of up to `max_ranges` ranges covering `integers`, split at the widest gaps."""
    values = np.unique(integers)
    if len(values) == 0:
        return lit(False)
    gaps = np.diff(values.astype(np.float64))
    widest = np.argsort(-gaps, kind="stable")[: max_ranges - 1]
    runs = np.split(values, np.sort(widest[gaps[widest] > 1]) + 1)
    return expr(
        " OR ".join(
            f"`{col_name}` >= {run[0]} AND `{col_name}` <= {run[-1]}" for run in runs
        )
    )


def null_as_false(condition: Column) -> Column:
    """Return `condition` with null treated as false."""
    return coalesce(condition, lit(False))


def hash_fraction(seed: int, *columns: ColumnLike) -> Column:
    """Hash `columns` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)
