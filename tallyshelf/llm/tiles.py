"""Partition the pairwise comparisons within a group into tiles of bounded size.

A group has *active* rows, which are compared with every other row, and *passive* rows, which need
no comparison with each other. A small group is a single tile. A large group is split into blocks,
and each tile holds an active block, either alone or paired with a later block. Every required pair
is compared in exactly one tile. If nearly all rows are passive, the number of tiles grows only
linearly with the group size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.arrays import numbers, row_sums, run_bounds, rebatch_by_key
from tallyshelf.session import get_shuffle_partitions

# Values of ``party``, a row's role in a tile. OPEN rows are compared with all later rows, LEFT rows
# only with RIGHT rows, and RIGHT rows initiate no comparisons.
OPEN, LEFT, RIGHT = 0, 1, 2


def assign_tiles(
    group_key: Column,
    member_key: Column,
    is_passive: Column,
    active_size: Column,
    passive_size: Column,
    block_size: int,
) -> Column:
    """Explode a row into one ``tile`` and ``party`` pair for each tile it belongs to.

    ``active_size`` and ``passive_size`` are the sizes of the two parts of the row's group, in the
    same unit as ``block_size``. The hash of ``member_key`` determines the row's block.
    """
    active_blocks = F.ceil(active_size / block_size)
    passive_blocks = F.ceil(passive_size / block_size)
    member_hash = F.xxhash64(member_key)
    block = F.when(is_passive, active_blocks + F.pmod(member_hash, passive_blocks))
    block = block.otherwise(F.pmod(member_hash, active_blocks))
    num_tiles = F.when(is_passive, active_blocks).otherwise(
        active_blocks + passive_blocks
    )

    def make_assignment(tile: Column, party: Column) -> Column:
        return F.struct(tile.alias("tile"), party.alias("party"))

    def assign_block_pair(other: Column) -> Column:
        party = F.when(block == other, OPEN).when(block < other, LEFT).otherwise(RIGHT)
        return make_assignment(
            F.xxhash64(group_key, F.least(block, other), F.greatest(block, other)),
            party,
        )

    single_tile = F.array(
        make_assignment(
            F.xxhash64(group_key), F.when(is_passive, RIGHT).otherwise(OPEN)
        )
    )
    block_tiles = F.transform(
        F.sequence(F.lit(0).cast("long"), num_tiles - 1), assign_block_pair
    )
    assignments = F.when(
        active_size + passive_size <= block_size, single_tile
    ).otherwise(block_tiles)
    return F.inline(F.when(active_size > 0, assignments))


def map_tiles(
    seated: DataFrame,
    work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to batches of complete tiles, sorted by ``tile``, ``party`` and ``node``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            yield from work(batch)

    # Set the partition count explicitly: tiles cost more to process than their byte size suggests.
    partitioned = seated.repartition(
        get_shuffle_partitions(seated.sparkSession), "tile"
    )
    return partitioned.sortWithinPartitions("tile", "party", "node").mapInArrow(
        process_partition, schema
    )


def partner_ranges(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop of each row's comparison range in a ``map_tiles`` batch."""
    party = numbers(batch["party"])
    bounds = run_bounds(numbers(batch["tile"]))
    stops = np.repeat(bounds[1:], np.diff(bounds))
    right_counts = np.repeat(
        row_sums((party == RIGHT).astype(np.int64), bounds), np.diff(bounds)
    )
    starts_by_party = [np.arange(1, len(party) + 1), stops - right_counts, stops]
    return np.choose(party, starts_by_party), stops
