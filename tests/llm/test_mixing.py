import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nearlake.llm import mixing, queries
from tests.helpers import get_query_plan
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "doc_id bigint, source string, text string"


def test_allocation_redistributes_excess_within_source_limits():
    shares = mixing.allocate_by_weight(
        120, np.array([3.0, 1, 2, 0]), np.array([10.0, 500, 60, 9])
    )
    assert shares.tolist() == [10, 50, 60, 0]
    assert mixing.allocate_by_weight(
        99, np.array([1.0, 1]), np.array([2.0, 0])
    ).tolist() == [2, 0]


@pytest.mark.parametrize("budget, max_rate", [(0.3, 1), (1.5, 2), (2.5, 4)])
def test_exponentially_tilted_sampling_meets_targets_within_tolerance(
    spark, budget, max_rate
):
    rng = random.Random(0)
    counts = {"hot": 6000, "b": 2500, "Z": 3000, "é": 2000, None: 1, "0": 3}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, s, int(rng.lognormvariate(4, 1.3)) * (s != "0"))
        for n, s in enumerate(sources)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, words bigint")

    def compute_shares(df):
        measured = mixing.measure_documents(df, col("words"))
        plan = mixing.plan_mix(
            measured, mixing.repeating_weights(3, 1, 2), budget, max_rate
        )
        assert plan.sources == ["0", "Z", "b", "hot", "é", None]
        shares = plan.with_shares(df, col("words"), "share")
        return shares.select("doc_id", "source", "share.*").orderBy("doc_id").toPandas()

    shares = compute_shares(docs)
    assert shares["copies"].equals(compute_shares(docs.repartition(5))["copies"])
    assert ((shares["copies"] - shares["rate"]).abs() < 1).all()
    assert shares["rate"].max() <= max_rate
    by_source = shares.groupby("source", dropna=False)
    assert by_source["target"].first().sum() == pytest.approx(
        budget * shares["size"].sum()
    )
    for _, group in by_source:
        target = group["target"].iloc[0]
        assert group["rate"] @ group["size"] == pytest.approx(target, abs=1)
        assert (
            abs(group["copies"] @ group["size"] - target)
            <= group["size"].max() / 2 + 1e-6
        )
        unclipped = group[
            group["rate"].between(1e-200, max_rate, "neither") & (group["size"] > 0)
        ]
        assert (
            unclipped.empty
            or np.ptp(np.log(unclipped["rate"]) / unclipped["size"]) < 1e-12
        )


def test_edge_case_rows_are_copied_unchanged(spark):
    rows = [
        (1, "a", "w " * 300_000),
        (None, None, "x y"),
        (None, None, "x y"),
        (3, "a", None),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, (4, "b", ""), (5, "c", "z")], SCHEMA)
    )
    mixed = mixing.mix_sources(
        docs, lambda sources: [s != "c" for s in sources], budget=3
    )
    assert mixed.columns == docs.columns
    assert Counter(row["doc_id"] for row in mixed.collect()) == {
        1: 2,
        None: 4,
        3: 1,
        4: 1,
    }
    assert set(mixed.collect()) <= set(docs.collect())
    assert (
        mixing.mix_sources(docs.limit(0), mixing.repeating_weights(1)).collect() == []
    )


def test_job_runs_without_python_workers(spark, corpus, capsys):
    mix = queries.balance_sources(spark, corpus)
    assert not any(
        operator in get_query_plan(mix, capsys)
        for operator in ("Python", "Arrow", "ExistingRDD")
    )
    total_size, sampled_size = mix.agg(F.sum("size"), F.sum("taken")).first()
    assert sampled_size == pytest.approx(1.5 * total_size, rel=0.01)
