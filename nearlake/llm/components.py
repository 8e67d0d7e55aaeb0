"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from nearlake.runtime import materialize, scratch_scope


def _priority(node_col: str, iteration: int) -> Column:
    """Return a node's contraction priority: a hash of its id and the iteration.

    The first iteration uses the raw id, so a star centered on its lowest id contracts in one pass.
    """
    return xxhash64(node_col, lit(iteration)) if iteration else col(node_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in `edges`, which has integer columns ``a``, ``b``.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
    drops self-loops. This takes a logarithmic number of iterations on any graph, each on a smaller
    edge table. A component is labeled with the id of one of its nodes.
    """
    with scratch_scope() as retain:
        edges, mappings = edges.select("a", "b"), []
        for iteration in itertools.count():
            ordered = edges.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            )
            edges = materialize(ordered.filter(col("a") < col("b")).distinct())
            if edges.isEmpty():
                break
            a_is_lower = _priority("a", iteration) < _priority("b", iteration)
            target = when(a_is_lower, col("a")).otherwise(col("b")).alias("target")
            candidates = edges.select(explode(array("a", "b")).alias("node"), target)
            label = min_by("target", _priority("target", iteration))
            mappings.append(
                mapping := materialize(
                    candidates.groupBy("node").agg(label.alias("component"))
                )
            )
            relabeled = edges.join(mapping.toDF("a", "new_a"), "a").join(
                mapping.toDF("b", "new_b"), "b"
            )
            edges = relabeled.select("new_a", "new_b").toDF("a", "b")

        components = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            joined = mapping.join(
                components.toDF("component", "final"), "component", "left"
            )
            components = joined.select(
                "node", coalesce("final", "component").alias("component")
            )
        return retain(components)
