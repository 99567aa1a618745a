from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyshelf.operators import ordered
from tallyshelf.operators.ordered import plan_blocks, running_aggregate, so_far
from tallyshelf.operators.row_ids import (
    assign_row_ids,
    assign_ids_by_task,
    materialize_positions,
)
from tests.support.compare import assert_rows, get_executed_plan
from tests.support.encoders import make_dataframe

SCHEMA = "key STRING, position BIGINT, value BIGINT"


def running_sum(rows, over):
    return rows.withColumn("value", F.sum("value").over(so_far(over())))


@pytest.mark.parametrize("max_listed_keys", [10, 1])
@pytest.mark.parametrize("in_order", [True, False])
@pytest.mark.usefixtures("tiny_blocks")
def test_running_totals_carry_over_between_blocks(
    spark, monkeypatch, max_listed_keys, in_order
):
    monkeypatch.setattr(ordered, "MAX_LISTED_KEYS", max_listed_keys)
    positions = {
        "hot": range(-300, 300, 2),
        "warm": range(1, 90, 4),
        "cold": range(3, 900, 200),
    }
    positions[None] = range(50)
    df = make_dataframe(
        spark, [(key, pos, pos) for key in positions for pos in positions[key]], SCHEMA
    )
    blocks = plan_blocks(df, "key", "position")
    block_totals = [] if in_order else [F.sum("value").alias("value")]

    totals = running_aggregate(df, blocks, ["value"], running_sum, block_totals)

    assert blocks.levels == 2
    assert_rows(
        totals,
        [
            (key, pos, total)
            for key in positions
            for pos, total in zip(positions[key], accumulate(positions[key]))
        ],
    )


@pytest.mark.usefixtures("tiny_blocks")
def test_window_partitions_stay_within_block_size_with_bursts_and_outliers(spark):
    positions = [*range(2000), -(2**12), 2**14]
    df = make_dataframe(spark, [("hot", pos, 1) for pos in positions], SCHEMA)
    df = df.withColumn("widest", F.lit(0).cast("long"))

    def sum_and_track_window_size(rows, over):
        window_size = F.count_if(~F.col("_is_seed")).over(so_far(over()))
        max_window_size = F.greatest(window_size, F.max("widest").over(so_far(over())))
        return running_sum(rows, over).withColumn("widest", max_window_size)

    blocks = plan_blocks(df, "key", "position")
    totals = running_aggregate(
        df, blocks, ["value", "widest"], sum_and_track_window_size
    )
    assert_rows(
        totals.groupBy().max("value", "widest"),
        [(len(positions), 2**ordered.BLOCK_BITS)],
    )


@pytest.mark.usefixtures("many_tasks")
def test_row_ids_follow_mixed_sort_directions_with_hot_key(spark):
    rows = [("hot" if n % 3 else None if n % 2 else f"k{n:03}", n) for n in range(500)]
    df = make_dataframe(spark, rows, "key STRING, n INT").repartition(7)

    numbered = assign_row_ids(df, ["key", F.desc("n")], "row_id", first_id=2**40)

    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", -row[1]))
    assert_rows(
        numbered, [(row_id, *row) for row_id, row in enumerate(sorted_rows, 2**40)]
    )
    assert "Exchange" not in get_executed_plan(numbered)


def test_row_ids_are_stable_across_task_retries(spark):
    def fail_on_first_attempt(batches):
        yield next(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")
        yield from batches

    df = spark.range(60_000, numPartitions=3).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    numbered = assign_ids_by_task(materialize_positions(df), "row_id")
    assert_rows(numbered.groupBy(F.col("row_id") - F.col("id")).count(), [(1, 60_000)])


def test_row_ids_on_empty_input(spark):
    assert_rows(assign_row_ids(spark.range(0), ["id"], "row_id"), [])
