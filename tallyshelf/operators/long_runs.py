"""Apply runs of steps that are too long to hold in memory or repeat for every row.

Floating-point steps round, so they must be applied sequentially. The blocks of a run are built in
parallel, then streamed in order and applied to the key's distinct start values. A task holds a few
blocks and one *lane* (a hash bucket of start values) at a time; a key with more values is split
across several lanes.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.operators.relational import union_all
from tallyshelf.operators.skew import lookup_join
from tallyshelf.storage.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANE_VALUES = 16_384
# For up to this many values, a multiply-only block is applied as one cumulative product.
SCALAR_LOOP_THRESHOLD = 64


def compute_final_values(starts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return ``key``, ``start`` and the ``end`` value after all steps, for each distinct start.

    ``starts`` has ``key`` and ``start``. ``blocks`` has ``key``, a ``block`` number that defines
    their order, and sorted ``steps`` (see ``tallyshelf.functions.steps``).
    """
    return _propagate_values(starts, blocks, at_end=True).select(
        "key", "start", F.col("value").alias("end")
    )


def compute_block_start_values(starts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Like ``compute_final_values``, but return the running ``value`` before each ``block``."""
    return _propagate_values(starts, blocks, at_end=False)


def _propagate_values(starts: DataFrame, blocks: DataFrame, at_end: bool) -> DataFrame:
    starts = materialize(starts.filter(F.isnotnull("start")).distinct(), "start-values")
    lane_counts = starts.groupBy("key").agg(
        F.ceil(F.count("*") / LANE_VALUES).alias("lanes")
    )
    lane_id = F.pmod(F.xxhash64("start"), "lanes")
    all_lane_ids = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    bucketed_dfs = [
        lookup_join(starts, lane_counts, ["key"], ["start"]).withColumn(
            "lane", lane_id
        ),
        lookup_join(blocks, lane_counts, ["key"], ["block"]).withColumn(
            "lane", all_lane_ids
        ),
    ]
    schema = starts.selectExpr("key", "start", "0L AS block", "start AS value").schema
    values = (
        union_all(bucketed_dfs)
        .repartition("key", "lane")
        .sortWithinPartitions("key", "lane", F.asc_nulls_first("block"))
        .mapInArrow(partial(_propagate_lanes, at_end=at_end), schema)
    )
    return materialize(values, "carried-values")


def _propagate_lanes(
    batches: Iterator[pa.RecordBatch], at_end: bool
) -> Iterator[pa.RecordBatch]:
    columns = ("key", "lane", "start", "block", "steps")
    rows = (row for batch in batches for row in zip(*map(batch.column, columns)))
    for (key, _), lane_rows in groupby(rows, lambda row: row[:2]):
        for is_start, group in groupby(lane_rows, lambda row: row[2].is_valid):
            if is_start:
                starts = pa.array([row[2] for row in group])
                values = starts.to_numpy(zero_copy_only=False)
            else:
                for *_, block, steps in group:
                    if not at_end:
                        yield _build_lane_batch(key, starts, block, values)
                    values = _apply_block(values, steps.values)
        if at_end:
            yield _build_lane_batch(key, starts, pa.scalar(0), values)


def _build_lane_batch(
    key: pa.Scalar, starts: pa.Array, block: pa.Scalar, values: np.ndarray
) -> pa.RecordBatch:
    keys = pa.repeat(key, len(starts))
    blocks = pa.repeat(block, len(starts))
    values = pa.array(values, starts.type)
    return pa.record_batch(
        {"key": keys, "start": starts, "block": blocks, "value": values}
    )


def _apply_block(values: np.ndarray, steps: pa.StructArray) -> np.ndarray:
    """Apply a block of steps to each value. Results are bit-identical to ``steps.apply_steps``."""
    factors, shifts, floors = map(steps.field, ("factor", "shift", "low"))
    with np.errstate(over="ignore", invalid="ignore"):
        if (
            values.dtype == float
            and len(values) <= SCALAR_LOOP_THRESHOLD
            and not shifts.to_numpy().any()
        ):
            terms = np.column_stack(
                [values, np.tile(factors.to_numpy(), (len(values), 1))]
            )
            products = np.multiply.accumulate(terms, axis=1)
            if (products[:, 1:] >= floors.fill_null(-np.inf).to_numpy()).all():
                return products[:, -1] + 0.0
        for factor, shift, floor in zip(
            factors.tolist(), shifts.tolist(), floors.tolist()
        ):
            values = (values * factor if factor else np.zeros_like(values)) + shift
            if floor is not None:
                values = np.maximum(values, floor)
    return values
