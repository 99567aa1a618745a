"""Skew-tolerant running totals per key, where no key has to fit in a single task.

Each row has a position, an integer that is unique within its key. A non-skewed key is processed as
one group. A heavy (skewed) key is split into blocks of ``2 ** BLOCK_BITS`` consecutive positions,
which are recursively grouped into larger blocks until one is left. Because positions are unique,
no block at any level exceeds ``2 ** BLOCK_BITS`` rows, regardless of their distribution.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyshelf.operators.skew import (
    KEY_HASH,
    fits_one_task,
    lookup_join,
    estimate_key_counts,
)
from tallyshelf.storage.scratch import materialize

BLOCK_BITS = 15
# Up to this many heavy keys are inlined in the query plan; beyond that they are joined.
MAX_LISTED_KEYS = 1000

HEAVY = "_heavy"
_BLOCK = "_block"
_IS_SEED = "_is_seed"

WindowFactory = Callable[..., WindowSpec]
AccumulateFn = Callable[[DataFrame, WindowFactory], DataFrame]


@dataclass(frozen=True)
class BlockPlan:
    """Describes how heavy keys are split into blocks. Zero levels means no key is heavy."""

    key: str
    position: str
    levels: int = 0
    heavy: Sequence[int] | DataFrame = ()
    """The hashes of the heavy keys, as a short list or a DataFrame of ``KEY_HASH``."""

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the ``HEAVY`` flag to any DataFrame with the key and position columns."""
        key_hash = F.xxhash64(self.key)
        if not isinstance(self.heavy, DataFrame):
            return df.withColumn(HEAVY, key_hash.isin(*self.heavy))
        hashed_df = df.withColumn(KEY_HASH, key_hash)
        heavy_keys = self.heavy.withColumn(HEAVY, F.lit(True))
        flagged_df = lookup_join(
            hashed_df, heavy_keys, [KEY_HASH], [self.position], "left"
        )
        return flagged_df.withColumn(HEAVY, F.col(HEAVY).isNotNull()).drop(KEY_HASH)

    def label(self, level: int) -> Column:
        """Return a block id that is unique within a key at the given 1-based ``level``.

        The key's hash is mixed in because sorting by a number is faster than sorting by a string.
        """
        key_hash = F.xxhash64(self.key)
        if level > self.levels:
            return key_hash
        block = F.shiftright(self.position, BLOCK_BITS * level)
        return F.when(F.col(HEAVY), key_hash.bitwiseXOR(block)).otherwise(key_hash)


def plan_blocks(df: DataFrame, key: str, position: str) -> BlockPlan:
    """Detect heavy keys and compute how many levels of blocks their positions span."""
    if fits_one_task(df):
        return BlockPlan(key, position)
    span = F.max(position).cast("double") - F.min(position)
    key_counts = estimate_key_counts(df, [key], 2**BLOCK_BITS, span.alias("span"))
    heavy_keys = key_counts.filter(F.col("row_count") > 2**BLOCK_BITS)
    top_by_span = (
        heavy_keys.orderBy(F.desc("span")).limit(MAX_LISTED_KEYS + 1).collect()
    )
    if not top_by_span:
        return BlockPlan(key, position)

    levels = 1
    while top_by_span[0].span >= 2 ** (BLOCK_BITS * (levels + 1)):
        levels += 1
    if len(top_by_span) <= MAX_LISTED_KEYS:
        return BlockPlan(key, position, levels, [row[KEY_HASH] for row in top_by_span])
    return BlockPlan(
        key, position, levels, materialize(heavy_keys.select(KEY_HASH), "heavy-keys")
    )


def running_aggregate(
    df: DataFrame,
    blocks: BlockPlan,
    state_cols: Sequence[str],
    accumulate: AccumulateFn,
    block_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Replace ``state_cols`` with their running values within each key.

    ``accumulate(df, make_window)`` does this for rows that fit in ordinary windows:
    ``make_window()`` returns the window to use, and ``make_window(column)`` also partitions it by
    ``column``. ``accumulate`` must be associative, so that a result row can represent all rows up
    to it. Every block of a heavy key starts from such a row, its *seed*, which aggregates the
    preceding blocks. Seeds are computed recursively one level up, from one row of totals per block.

    ``block_aggs`` are aggregates that compute a block's final state, if it is order-independent.
    They avoid sorting heavy keys twice.
    """
    key, position = blocks.key, blocks.position

    def make_window(*extra_cols: str) -> WindowSpec:
        return Window.partitionBy(_BLOCK, key, *extra_cols).orderBy(
            F.desc(_IS_SEED), position
        )

    def aggregate_blocks(heavy_df: DataFrame) -> DataFrame:
        if block_aggs:
            return heavy_df.groupBy(_BLOCK, key, HEAVY).agg(
                F.max(position).alias(position), *block_aggs
            )
        running_df = accumulate(
            heavy_df.withColumn("_next", F.lead(position).over(make_window())),
            make_window,
        )
        return running_df.filter(F.col("_next").isNull()).select(
            key, HEAVY, position, *state_cols
        )

    def scan_level(level_df: DataFrame, level: int) -> DataFrame:
        block = blocks.label(level)
        level_df = level_df.withColumn(_IS_SEED, F.lit(False))
        if level <= blocks.levels:
            end_states = scan_level(
                aggregate_blocks(level_df.filter(HEAVY).withColumn(_BLOCK, block)),
                level + 1,
            )
            lagged_cols = (
                F.lag(name).over(make_window()).alias(name) for name in state_cols
            )
            start_states = end_states.select(
                key, HEAVY, position, _IS_SEED, *lagged_cols
            )
            seeds = start_states.filter(~F.col(_IS_SEED)).withColumn(
                _IS_SEED, F.lit(True)
            )
            level_df = level_df.unionByName(seeds, allowMissingColumns=True)
        return accumulate(level_df.withColumn(_BLOCK, block), make_window)

    return (
        scan_level(blocks.mark(df), 1)
        .filter(~F.col(_IS_SEED))
        .drop(HEAVY, _BLOCK, _IS_SEED)
    )


def running_totals(
    df: DataFrame, key: str, position: str, /, **aggregates: Callable[[str], Column]
) -> DataFrame:
    """Compute a running ``sum``, ``min`` or ``max`` per column using ``running_aggregate``."""

    def accumulate(block_df: DataFrame, make_window: WindowFactory) -> DataFrame:
        window = so_far(make_window())
        return block_df.withColumns(
            {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}
        )

    block_aggs = [agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
    return running_aggregate(
        df, plan_blocks(df, key, position), list(aggregates), accumulate, block_aggs
    )


def so_far(window: WindowSpec, end: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)
