"""Mix sources to target weights by entropy balancing, using only built-in Spark functions.

Among all sampling rates that give each source its target token count, entropy balancing
(Hainmueller, 2012) selects those closest in relative entropy to sampling every document once. The
rates are exponential tilts, ``min(max_rate, exp(tilt * size))``, with one tilt per source. The
tilts are found by minimizing a convex dual with Newton's method, with the sums computed in Spark.

Rates are then rounded to integer copy counts. A plan holds only a few numbers per source, so
applying it is a narrow transformation: text is never shuffled, and no task needs an entire source.
"""

import itertools
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    exp,
    explode,
    floor,
    from_json,
    least,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from nearlake.errors import (
    InvalidOptionError,
    CheckFailed,
    BroadcastTooLargeError,
    require_positive,
)
from nearlake.functions.expressions import constant_at, pushdown_barrier, hash_fraction
from nearlake.llm.texts import unused_column_names, word_count
from nearlake.runtime import materialize, scratch_scope

MAX_SOURCES = 100_000

Weights = Callable[[list[str | None]], Sequence[float]]

_MAX_NEWTON_STEPS = 200
# exp(-40) rounds to zero copies, and exp(40) exceeds any reasonable `max_rate`.
_MAX_EXPONENT = 40.0
_PRIORITY_BITS = 50
_DIGIT_BITS = 10


def repeating_weights(*pattern: float) -> Weights:
    """Return weights that cycle `pattern` over the sources (sorted by code point, nulls last)."""
    return lambda sources: list(
        itertools.islice(itertools.cycle(pattern), len(sources))
    )


def allocate_by_weight(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Split `total` by weight, capping each share at its limit and redistributing the excess."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        per_weight = (total - limits[is_capped].sum()) / (
            weights[~is_capped].sum() or 1
        )
        shares = np.where(is_capped, limits, weights * per_weight)
        if not (over_limit := shares > limits).any():
            return shares
        is_capped |= over_limit


def _sampling_rate(tilt: Column, size: Column, max_rate: int) -> Column:
    return least(exp(least(tilt * size, lit(_MAX_EXPONENT))), lit(float(max_rate)))


def _priority(rate: Column, uniform: Column) -> Column:
    """Return the Pareto sampling priority of the rate's fractional part; lowest rounds up first."""
    fraction = rate - floor(rate)
    down_weight = uniform * (1 - fraction)
    up_weight = (1 - uniform) * fraction
    scaled = down_weight / (down_weight + up_weight) * float((1 << _PRIORITY_BITS) - 1)
    return when(fraction > 0, scaled.cast("bigint"))


def _sums_by_source(df: DataFrame, num_sources: int, *values: Column) -> np.ndarray:
    sums = np.zeros((len(values), num_sources))
    for source_idx, *totals in df.groupBy("place").agg(*map(F.sum, values)).collect():
        sums[:, source_idx] = [total or 0 for total in totals]
    return sums


def _solve_tilts(
    histogram: DataFrame, sizes: np.ndarray, targets: np.ndarray, max_rate: int
) -> np.ndarray:
    """Solve for each source's tilt using Newton's method on the dual.

    The gradient is each source's expected token count minus its target. The rate cap creates flat
    regions in the dual, so a step that leaves the current bracket falls back to bisection.
    """
    is_saturated = (targets >= max_rate * sizes) | (targets <= 0)
    tilts = np.where(
        is_saturated, np.where(targets > 0, _MAX_EXPONENT, -_MAX_EXPONENT), 0
    )
    # Sizes are at least 1, so the tilt lies between 0 and the log of the mean rate.
    log_mean_rate = np.log(np.where(is_saturated, 1, targets / np.maximum(sizes, 1)))
    low = np.minimum(log_mean_rate, 0)
    high = np.maximum(log_mean_rate, 0)
    for _ in range(_MAX_NEWTON_STEPS):
        rate = _sampling_rate(
            constant_at(tilts, "double", "place"), col("size"), max_rate
        )
        tokens = rate * col("size") * col("count")
        curvature_term = when(rate < max_rate, tokens * col("size"))
        expected, curvature = _sums_by_source(
            histogram, len(tilts), tokens, curvature_term
        )
        gradient = expected - targets
        converged = is_saturated | (np.abs(gradient) <= 0.5 + 1e-7 * targets)
        if converged.all():
            return tilts
        low = np.where(gradient < 0, tilts, low)
        high = np.where(gradient > 0, tilts, high)
        step = tilts - gradient / np.maximum(curvature, 1e-30)
        safe_step = np.where((low < step) & (step < high), step, (low + high) / 2)
        tilts = np.where(converged, tilts, safe_step)
    raise CheckFailed(f"the rates have not settled after {_MAX_NEWTON_STEPS} steps")


def _solve_cutoffs(
    candidates: DataFrame, deficits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's priority cutoff and remaining token deficit.

    The total size of the documents below a cutoff fits within the source's deficit. Cutoffs are
    found by radix selection over histograms, which avoids sorting any source.
    """
    cutoffs = np.zeros(len(deficits), np.int64)
    deficits = deficits.copy()
    unresolved = np.ones(len(deficits), bool)
    for shift in range(_PRIORITY_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        digit = shiftright(
            col("priority") - constant_at(cutoffs, "bigint", "place"), shift
        )
        is_active = constant_at(unresolved, "boolean", "place") & digit.between(
            0, 2**_DIGIT_BITS - 1
        )
        bins = (
            candidates.filter(is_active)
            .groupBy("place", digit.alias("digit"))
            .agg(
                F.sum("size").alias("tokens"),
                (F.min("priority") < F.max("priority")).alias("mixed"),
            )
        )
        running_total = F.sum("tokens").over(
            Window.partitionBy("place").orderBy("digit")
        )
        eligible_bins = bins.withColumn("before", running_total - col("tokens")).filter(
            col("before") <= constant_at(np.maximum(deficits, 0), "double", "place")
        )
        last_bin = F.max(struct("digit", "before", "tokens", "mixed"))
        unresolved = np.zeros(len(deficits), bool)
        for source_idx, cutoff_bin in (
            eligible_bins.groupBy("place").agg(last_bin).collect()
        ):
            deficits[source_idx] -= cutoff_bin["before"]
            unresolved[source_idx] = cutoff_bin["mixed"]
            cutoffs[source_idx] += cutoff_bin["digit"] << shift
        if not unresolved.any():
            break
    return cutoffs, deficits


def _find_remainder_priorities(
    candidates: DataFrame, cutoffs: np.ndarray, deficits: np.ndarray
) -> np.ndarray:
    """Return the priority of the extra document that best fills each source's deficit, or -1."""
    deficit = constant_at(deficits, "double", "place")
    priorities = np.full(len(deficits), -1)
    unselected = candidates.filter(
        col("priority") >= constant_at(cutoffs, "bigint", "place")
    )
    residuals = unselected.groupBy("place", "priority").agg(
        F.abs(F.sum("size") - deficit).alias("miss")
    )
    best = F.min(struct("miss", "priority"))["priority"]
    for source_idx, priority in (
        residuals.filter(col("miss") < deficit).groupBy("place").agg(best).collect()
    ):
        priorities[source_idx] = priority
    return priorities


def _join_sources(
    df: DataFrame, source: str, sources: list[str | None], index_col: str
) -> DataFrame:
    """Add `index_col` with each row's index in `sources` (at most `MAX_SOURCES` entries)."""
    name_col = f"{index_col}_name"
    names = from_json(lit(json.dumps(sources)), "array<string>")
    lookup = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(names).alias(index_col, name_col)
    )
    return df.join(broadcast(lookup), col(source).eqNullSafe(col(name_col))).drop(
        name_col
    )


@dataclass(frozen=True)
class MixPlan:
    """Per-source token counts, targets, tilts, and the priorities whose rates are rounded up."""

    sources: list[str | None]
    sizes: np.ndarray
    targets: np.ndarray
    tilts: np.ndarray
    cutoffs: np.ndarray
    closers: np.ndarray
    max_rate: int
    seed: int

    def with_shares(
        self,
        docs: DataFrame,
        size: Column,
        output_col: str,
        key: str = "doc_id",
        source: str = "source",
    ) -> DataFrame:
        """Add a struct of ``size``, ``source_size``, ``target``, ``rate`` and ``copies``."""
        index_col, size_col = unused_column_names(docs, "place", "size")
        indexed = _join_sources(docs, source, self.sources, index_col)
        rate = _sampling_rate(
            constant_at(self.tilts, "double", index_col), col(size_col), self.max_rate
        )
        priority = _priority(rate, hash_fraction(self.seed, key, size_col))
        cutoff, remainder_priority = (
            constant_at(values, "bigint", index_col)
            for values in (self.cutoffs, self.closers)
        )
        extra_copy = when(
            (priority < cutoff) | (priority == remainder_priority), 1
        ).otherwise(0)
        share = struct(
            col(size_col).alias("size"),
            constant_at(self.sizes, "bigint", index_col).alias("source_size"),
            constant_at(self.targets, "double", index_col).alias("target"),
            rate.alias("rate"),
            (floor(rate) + extra_copy).cast("int").alias("copies"),
        )
        with_size = indexed.select("*", pushdown_barrier(**{size_col: size}))
        return with_size.withColumn(output_col, share).drop(index_col, size_col)


def measure_documents(
    docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Materialize the ``key``, ``source`` and ``size`` columns that `plan_mix` reads repeatedly."""
    columns = col(key).alias("key"), col(source).alias("source"), size.alias("size")
    return materialize(docs.select(*columns))


def plan_mix(
    doc_sizes: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the total token count, with up to `max_rate` copies per document.

    Each source's target is its weighted share, capped at `max_rate` times its size, with any excess
    redistributed to the other sources. The sampled size is within half a document of the target.

    Null is treated as a regular source. Documents of size 0 get one copy, rows with the same key
    and size are rounded together, and empty input produces an empty plan. Plans are deterministic.
    """
    require_positive(budget=budget, max_rate=max_rate)
    totals = doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise BroadcastTooLargeError(f"a mix has more than {MAX_SOURCES} sources")
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    sources = [row[0] for row in totals]
    sizes = np.array([row[1] for row in totals], np.int64)
    source_weights = np.array(weights(sources), float)
    if source_weights.shape != sizes.shape or not (source_weights >= 0).all():
        raise InvalidOptionError("every source needs a weight of 0 or more")
    targets = allocate_by_weight(
        budget * sizes.sum(), source_weights, max_rate * sizes.astype(float)
    )

    indexed = _join_sources(
        doc_sizes.filter(col("size") > 0), "source", sources, "place"
    )
    with scratch_scope():
        histogram = materialize(indexed.groupBy("place", "size").count())
        # Round to float32 to remove noise caused by Spark's nondeterministic summation order.
        tilts = (
            _solve_tilts(histogram, sizes, targets, max_rate)
            .astype(np.float32)
            .astype(float)
        )
        rate = _sampling_rate(
            constant_at(tilts, "double", "place"), col("size"), max_rate
        )
        priority = _priority(rate, hash_fraction(seed, "key", "size")).alias("priority")
        candidates = materialize(
            indexed.select("place", "size", floor(rate).alias("sure"), priority)
        )
        (base_tokens,) = _sums_by_source(
            candidates, len(sources), col("sure") * col("size")
        )
        cutoffs, deficits = _solve_cutoffs(candidates, targets - base_tokens)
        remainder_priorities = _find_remainder_priorities(candidates, cutoffs, deficits)
    return MixPlan(
        sources, sizes, targets, tilts, cutoffs, remainder_priorities, max_rate, seed
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: int = 2,
    *,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` with the copy counts from `plan_mix`, measuring document size in words."""
    with scratch_scope():
        plan = plan_mix(
            measure_documents(docs, word_count(text), key, source),
            weights,
            budget,
            max_rate,
            seed,
        )
    share_col, copy_col = unused_column_names(docs, "share", "copy")
    shares_df = plan.with_shares(docs, word_count(text), share_col, key, source)
    exploded_copies = explode(array_repeat(lit(0), col(share_col)["copies"]))
    return shares_df.withColumn(copy_col, exploded_copies).drop(share_col, copy_col)
