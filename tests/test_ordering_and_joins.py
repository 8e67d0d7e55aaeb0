import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from nearlake.errors import InvalidOptionError
from nearlake.operators.joins import lookup_join
from nearlake.operators.ordering import number_rows, running_total, take_first, top_k
from nearlake.runtime import materialize
from tests.brute_force import assert_rows_equal, collect_rows
from tests.helpers import get_query_plan, setting


@pytest.fixture
def scattered(spark):
    """Yield a DataFrame of unique, unevenly spaced keys that forces a multi-partition sort."""
    df = spark.range(-250, 250).selectExpr(
        "id * id * id AS key", "id % 3 + 2 AS weight"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield df.repartition(5)


def test_number_rows_is_contiguous_across_partitions(scattered):
    numbered_df, count = number_rows(scattered, ["key"], "number", start=2**40)
    assert count == 500 and numbered_df.rdd.getNumPartitions() > 1
    expected = [(key**3, 2**40 + offset) for offset, key in enumerate(range(-250, 250))]
    assert numbered_df.select("key", "number").collect() == expected


def test_number_rows_handles_empty_input(scattered):
    numbered_df, count = number_rows(scattered.filter("key > 1e15"), ["key"], "number")
    assert (numbered_df.collect(), count) == ([], 0)


def test_running_total_sums_all_preceding_rows(scattered):
    rows = (
        running_total(scattered, ["key"], "weight", "before").orderBy("key").collect()
    )
    totals = list(itertools.accumulate((row.weight for row in rows), initial=0))
    assert [row.before for row in rows] == totals[:-1]


@pytest.mark.parametrize("rows", [1, 123, 500, 501])
def test_take_first(scattered, rows):
    actual_keys = sorted(
        row.key for row in take_first(scattered, rows, "key").collect()
    )
    assert actual_keys == [key**3 for key in range(-250, 250)][:rows]


def test_top_k_breaks_ties_and_limits_before_shuffle(spark, capsys):
    scored_df = spark.createDataFrame(
        [(1, 7, 0.1), (1, 3, 0.1), (1, 5, 0.0)], "q int, key int, d double"
    )
    top_df = top_k(scored_df, 2, ["q"], ["d", "key"])
    assert top_df.select("rank", "key").collect() == [(1, 5), (2, 3)]
    assert "Partial" in get_query_plan(top_df, capsys)
    with pytest.raises(InvalidOptionError):
        top_k(scored_df, 0, ["q"], ["d"])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 = 1 THEN null ELSE id END AS key"
    )
    df = spark.range(3000).selectExpr("id", key_expr)
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS v")
    salted_df = lookup_join(df, lookup_df, ["key"], how, rows_per_slice=50)
    assert_rows_equal(salted_df, collect_rows(df.join(lookup_df, "key", how)), "id")


def test_salting_distributes_hot_key_across_partitions(spark, scattered):
    df = materialize(spark.range(3000).selectExpr("id", "bigint(8) AS key"))

    def get_partition_sizes(rows_per_slice):
        joined_df = lookup_join(df, scattered, ["key"], rows_per_slice=rows_per_slice)
        return [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        unsalted = get_partition_sizes(3000)
        salted = get_partition_sizes(100)
    assert unsalted == [3000] and sum(salted) == 3000 and max(salted) < 1000


def test_small_lookup_pushes_down_key_filter(spark, table, capsys):
    hits = spark.createDataFrame([(0,), (2**31,)], "doc_id bigint")
    joined_df = lookup_join(hits, table("live_documents"), ["doc_id"])
    assert joined_df.count() == 2
    assert "In(doc_id, [0,2147483648])" in get_query_plan(joined_df, capsys)


def test_lookup_avoids_skew_when_frequent_keys_share_one_file(spark, scattered):
    df = materialize(spark.range(3000).selectExpr("id", "id % 100 AS key"))
    single_file_df = materialize(
        spark.range(0, 50_000, 1, 1).selectExpr("id AS key", "hex(id) AS v")
    )
    joined_df = lookup_join(df, single_file_df, ["key"], rows_per_slice=1000)
    partition_stats = joined_df.groupBy(spark_partition_id()).agg(
        F.count("id").alias("load"), F.max("v")
    )
    partition_sizes = [row.load for row in partition_stats.collect()]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) <= 1000
