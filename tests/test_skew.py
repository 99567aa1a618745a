import random

import pytest
from pyspark.sql import functions as F

from tallyshelf.operators import components
from tallyshelf.operators.components import connected_components
from tallyshelf.operators.skew import join_inner, join_left, lookup_join
from tests.support.compare import assert_rows, get_executed_plan, collect_rows
from tests.support.encoders import make_dataframe


def create_keyed_df(spark, id_column: str, keys: list):
    return make_dataframe(spark, enumerate(keys), f"{id_column} BIGINT, key STRING")


@pytest.fixture
def left(spark):
    return create_keyed_df(
        spark, "a", ["both"] * 20 + ["left"] * 20 + ["alone", None] * 9 + ["right", "x"]
    )


@pytest.fixture
def right(spark):
    return create_keyed_df(
        spark, "b", ["both"] * 15 + ["right"] * 20 + [None] * 9 + ["left", "x", "y"]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("salted_joins")
def test_salted_lookup_join_matches_unsalted_join(left, right, how):
    expected = collect_rows(left.join(right, "key", how))
    assert_rows(lookup_join(left, right, ["key"], ["a"], how), expected)


@pytest.mark.parametrize("join, how", [(join_inner, "inner"), (join_left, "left")])
@pytest.mark.usefixtures("salted_joins")
def test_salting_both_sides_matches_unsalted_join(left, right, join, how):
    assert_rows(
        join(left, right, ["key"], "a", "b"), collect_rows(left.join(right, "key", how))
    )


@pytest.mark.usefixtures("salted_joins", "many_tasks")
def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(4000).withColumn("key", F.when(F.col("id") > 0, "hot"))
    joined_df = lookup_join(
        skewed_df, create_keyed_df(spark, "b", ["hot"]), ["key"], ["id"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3999
    assert max(partition_sizes) < 1200


def test_join_is_salted_only_when_keys_are_skewed(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = spark.range(100).toDF("key")

    def is_salted(key_expr: str) -> bool:
        df = spark.range(1_000_000).selectExpr("id", f"{key_expr} AS key")
        return "_salt" in get_executed_plan(
            lookup_join(df, lookup_df, ["key"], ["id"], "left")
        )

    assert not is_salted("id div 1000")
    assert is_salted("if(id < 20000, 7, id)")
    assert is_salted("if(id < 20000, NULL, id)")


def test_broadcastable_join_is_not_salted(left, right):
    assert "_salt" not in get_executed_plan(lookup_join(left, right, ["key"], ["a"]))


@pytest.mark.parametrize(
    "edges_per_batch, last_pass", [("10", 5), ("10000", 0), ("10", 10_000)]
)
def test_connected_components_of_long_chain_star_and_pair(
    spark, configure, monkeypatch, edges_per_batch, last_pass
):
    monkeypatch.setattr(components, "LAST_PASS_EDGES", last_pass)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    chain = random.Random(1).sample(range(1000), 300)
    star = list(range(1000, 1200))
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [(-1, -2), (-2, -1), (-5, -5)]

    components_df = connected_components(
        make_dataframe(spark, edges, "a BIGINT, b BIGINT")
    )

    grouped_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(nodes for _, nodes in collect_rows(grouped_df)) == [
        [-2, -1],
        sorted(chain),
        star,
    ]
    assert all(
        component_id == nodes[0] for component_id, nodes in collect_rows(grouped_df)
    )
