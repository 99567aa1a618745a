"""Assign consecutive row ids in a total order without moving all rows to a single partition.

The rows are written once to scratch storage, each with its position in the task that wrote it.
Only the length of each run of rows is collected, and the cumulative lengths give the offsets that
convert positions to ids. Materializing first is required: range boundaries are sampled, so two
evaluations of the same sort may partition the rows differently.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyshelf.storage.scratch import materialize

TASK = "_task"
TASK_POSITION = "_place"
# Identifies a contiguous run of positions within a task. If absent, each task is a single run.
RUN = "_run"


def assign_row_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_column: str = "id",
    first_id: int = 1,
) -> DataFrame:
    """Add consecutive ids starting at ``first_id``. ``order_by`` should be unique per row."""
    return assign_ids_by_task(
        materialize_positions(df.orderBy(*order_by).drop(RUN)), id_column, first_id
    )


def materialize_positions(df: DataFrame, counted: Column | bool = True) -> DataFrame:
    """Materialize ``df`` with each row's partition id (``TASK``) and ``TASK_POSITION``.

    Rows that are not ``counted`` get a null position and leave no gap in the sequence.
    """
    position = F.when(F.lit(counted), F.monotonically_increasing_id())
    position_cols = {TASK: F.spark_partition_id(), TASK_POSITION: position}
    if RUN not in df.columns:
        position_cols[RUN] = F.lit(0).cast("long")
    return materialize(df.withColumns(position_cols), "places")


def assign_ids_by_task(
    positions_df: DataFrame, id_column: str, first_id: int = 1
) -> DataFrame:
    """Convert materialized positions to ids in task order."""
    return assign_ids_by_run(
        positions_df, sorted(collect_run_stats(positions_df)), id_column, first_id
    )


def collect_run_stats(positions_df: DataFrame, *extra_aggs: Column) -> list[Row]:
    """Collect one row per run, with its ``first_place``, ``length`` and any ``extra_aggs``."""
    aggs = [
        F.min(TASK_POSITION).alias("first_place"),
        F.count("*").alias("length"),
        *extra_aggs,
    ]
    return positions_df.groupBy(TASK, RUN).agg(*aggs).collect()


def assign_ids_by_run(
    positions_df: DataFrame, run_stats: Sequence[Row], id_column: str, first_id: int
) -> DataFrame:
    """Convert materialized positions to ids, numbering runs in the order of ``run_stats``."""
    task_count = 1 + max((run[TASK] for run in run_stats), default=0)
    offsets_by_task = [{"runs": [], "offsets": []} for _ in range(task_count)]
    for run in run_stats:
        offsets_by_task[run[TASK]]["runs"].append(run[RUN])
        offsets_by_task[run[TASK]]["offsets"].append(first_id - run.first_place)
        first_id += run.length
    # A single JSON literal is much cheaper to send to the JVM than one literal per task.
    schema = "array<struct<runs: array<long>, offsets: array<long>>>"
    task_entry = F.from_json(F.lit(json.dumps(offsets_by_task)), schema)[F.col(TASK)]
    offset = F.element_at(
        task_entry["offsets"],
        F.array_position(task_entry["runs"], F.col(RUN)).cast("int"),
    )
    return positions_df.select(
        (F.col(TASK_POSITION) + offset).alias(id_column), "*"
    ).drop(TASK, RUN, TASK_POSITION)
