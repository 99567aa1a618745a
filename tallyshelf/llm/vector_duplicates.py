"""Exact near-duplicate detection for embeddings, using a pigeonhole similarity join on subspaces.

Unit vectors with cosine similarity of at least ``c`` have a squared distance of at most ``2 - 2c``.
After a rotation, their dimensions are split into blocks, each with an equal share of that bound.
A matching pair is within the bound in at least one block, so a range join on each subspace has no
false negatives. Each pair is verified only in the first block where it is a candidate, which
deduplicates candidate pairs without materializing them.

Each subspace is partitioned into grid cells. A vector is assigned to a home cell and replicated to
the higher-numbered cells within its search radius. Oversized cells are split into tiles. If a label
has too few vectors to benefit from partitioning, all blocks share one cell and are joined together
in its tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.arrays import (
    to_list_array,
    mix64,
    numbers,
    concat_ranges,
    run_bounds,
)
from tallyshelf.llm.tiles import map_tiles, partner_ranges, assign_tiles
from tallyshelf.llm.vectors import as_matrix, is_finite
from tallyshelf.operators.components import connected_components, union_components
from tallyshelf.operators.skew import lookup_join
from tallyshelf.storage.scratch import materialize

CELL_ASSIGNMENTS_TYPE = "array<struct<block long, cell long, visits boolean>>"
FINGERPRINT_COLUMNS = ["vector_hash", "vector_check"]
# Rotated coordinates are quantized to multiples of 1 / GRID. Arithmetic on them is exact in double
# precision, so all tasks agree on the first block in which a pair is a candidate.
GRID = 2.0**24
ROW_BATCH_SIZE = 128
# Sentinel block ID for a cell shared by all blocks.
ALL_BLOCKS = -1


def duplicate_vector_groups(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    block_width: int = 8,
    cell_components: int = 1 << 20,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows match if the cosine similarity of their ``embedding``, in double precision, is at least
    ``threshold`` and they have the same value in the ``within`` column, if given. ``n_links``
    counts direct matches. ``component_id`` is the minimum ID in the connected component, and that
    row is marked ``kept``. ``cell_components`` is the target cell size, in vector elements.

    A row has no matches and is kept if its ID or ``within`` value is null, or if its vector is
    null, zero or contains null or non-finite elements. Vectors of different lengths never match.
    Exact duplicates match each other, and rows with the same ID share their matches. Other columns
    are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1 or block_width < 1:
        raise ValueError(
            "The threshold must be a cosine, and a block needs a coordinate"
        )
    join = _SubspaceJoin(threshold, block_width)
    label = F.col(within) if within else F.lit(0)
    vector = F.col("embedding")
    is_valid = F.col("vec_id").isNotNull() & label.isNotNull() & is_finite(vector)
    is_valid &= F.exists(vector, lambda x: x != 0)
    hashed = embeddings.select(
        F.col("vec_id").cast("long"),
        label.alias("label"),
        vector,
        F.when(is_valid, F.xxhash64(label, vector)).alias("vector_hash"),
        F.xxhash64(vector, label).alias("vector_check"),
    )
    distinct = hashed.dropna(subset="vector_hash").groupBy(
        *FINGERPRINT_COLUMNS, "label", "embedding"
    )
    distinct = distinct.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = materialize(distinct.withColumn("width", F.size("embedding")), "vectors")

    tiled = _assign_vector_tiles(distinct, join, cell_components)
    matches = materialize(
        map_tiles(tiled, join.link, "node long, links long, b long"), "links"
    )
    components = connected_components(matches.select(F.col("node").alias("a"), "b"))
    per_vector = (
        distinct.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .select(
            *FINGERPRINT_COLUMNS,
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    duplicates = materialize(per_vector.filter(F.col("n_links") > 0), "linked-vectors")
    component = F.coalesce("component", "vec_id")
    fingerprints = hashed.select("vec_id", *FINGERPRINT_COLUMNS)
    return lookup_join(
        fingerprints, duplicates, FINGERPRINT_COLUMNS, ["vec_id"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _assign_vector_tiles(
    vectors: DataFrame, join: "_SubspaceJoin", cell_components: int
) -> DataFrame:
    """Assign each vector to tiles in its home cells and in the cells it is replicated to."""
    group_keys = ["label", "width"]
    num_cells = F.sum("width") / cell_components
    # Unpartitioned, each vector is shuffled about num_cells times; partitioned, at least once per block.
    should_partition = num_cells > F.ceil(F.col("width") / join.block_width)
    split_depth = F.when(should_partition, F.ceil(F.log2(num_cells))).otherwise(0)
    group_depths = materialize(
        vectors.groupBy(*group_keys).agg(split_depth.alias("halvings")), "spaces"
    )
    assignments = F.arrow_udf(join.places, CELL_ASSIGNMENTS_TYPE)(
        "embedding", "halvings"
    )
    assigned = lookup_join(vectors, group_depths, group_keys, ["node"])
    assigned = assigned.select(
        *group_keys, "node", "copies", "embedding", assignments.alias("places")
    )
    assigned = (
        materialize(assigned, "places").select("*", F.inline("places")).drop("places")
    )

    cell_keys = [*group_keys, "block", "cell"]
    is_replica = F.col("visits")
    cell_sizes = assigned.groupBy(*cell_keys).agg(
        (F.count_if(~is_replica) * F.col("width")).alias("active"),
        (F.count_if(is_replica) * F.col("width")).alias("passive"),
    )
    active = F.col("active")
    passive = F.col("passive")
    oversized = materialize(
        cell_sizes.filter(active + passive > cell_components), "crowded-cells"
    )
    with_sizes = lookup_join(assigned, oversized, cell_keys, ["node"], "left").fillna(
        {"active": 1, "passive": 0}
    )
    tiles = assign_tiles(
        F.struct(*cell_keys),
        F.col("node"),
        is_replica,
        active,
        passive,
        cell_components,
    )
    return with_sizes.select("node", "copies", "embedding", "block", tiles)


@dataclass(frozen=True)
class _SubspaceJoin:
    """Executor-side grid partitioning and pair matching for the similarity join."""

    threshold: float
    block_width: int

    def places(self, vectors: pa.Array, split_depths: pa.Array) -> pa.Array:
        """Return the home cell and in-range higher-numbered cells for each vector and block."""
        grid_specs = np.column_stack(
            [numbers(vectors.value_lengths()), numbers(split_depths)]
        )
        chunks = []
        for spec in np.unique(grid_specs, axis=0):
            rows = np.flatnonzero((grid_specs == spec).all(axis=1))
            if not spec[1]:
                cell = np.zeros(len(rows), np.int64)
                chunks.append(
                    (rows, np.full(len(rows), ALL_BLOCKS), cell, cell.astype(bool))
                )
                continue
            rotated = self._rotate(_rescale_vectors(vectors.take(rows)))
            for block, points in enumerate(rotated):
                point_idx, cell, is_replica = self._cells(
                    points, len(rotated), int(spec[1])
                )
                chunks.append(
                    (rows[point_idx], np.full(len(point_idx), block), cell, is_replica)
                )
        row, *columns = map(np.concatenate, zip(*chunks))
        order = np.argsort(row, kind="stable")
        columns = [column[order] for column in columns]
        assignments = pa.StructArray.from_arrays(columns, ["block", "cell", "visits"])
        return to_list_array(
            assignments, np.searchsorted(row[order], np.arange(len(vectors) + 1))
        )

    def link(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each matched row's match count and component representative within each tile."""
        for start, stop in pairwise(run_bounds(numbers(tiles["tile"]))):
            if stop - start > 1:
                yield self._link_tile(tiles[start:stop])

    def _link_tile(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        nodes = numbers(tile["node"])
        copies = numbers(tile["copies"])
        vectors = _rescale_vectors(tile["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        rotated = self._rotate(vectors)
        match_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right, pair_mask in self._candidates(tile, rotated):
            cosines = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            pair_mask &= cosines >= self.threshold
            match_counts[left] += pair_mask @ copies[right]
            match_counts[right] += copies[left] @ pair_mask
            a, b = np.nonzero(pair_mask & (roots[left, None] != roots[right]))
            roots = union_components(roots, left[a], right[b])
        rows = np.flatnonzero(match_counts)
        return pa.record_batch(
            {"node": nodes[rows], "links": match_counts[rows], "b": nodes[roots[rows]]}
        )

    def _candidates(
        self, tile: pa.RecordBatch, rotated: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield left and right indices and a mask of candidates not found in an earlier block."""
        tile_block = tile["block"][0].as_py()
        radius_sq = self._budget(len(rotated))
        partner_starts, _ = partner_ranges(tile)
        for block in range(len(rotated)) if tile_block == ALL_BLOCKS else [tile_block]:
            for left, right, pair_mask in _range_join(
                rotated[block], radius_sq, partner_starts
            ):
                for prev_block in rotated[:block]:
                    pair_mask &= (
                        _squared_distances(prev_block[left], prev_block[right])
                        > radius_sq
                    )
                    left, right, pair_mask = _drop_unpaired(left, right, pair_mask)
                yield left, right, pair_mask

    def _rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Return rotated unit vectors in grid units, indexed by (block, row, coordinate).

        The rotation applies random sign flips followed by a discrete cosine transform, so variance
        concentrated in a few dimensions is spread across all blocks.
        """
        width = vectors.shape[1]
        padded_width = math.ceil(width / self.block_width) * self.block_width
        angles = np.outer(np.arange(width) + 0.5, np.arange(padded_width) + 0.5) * (
            np.pi / padded_width
        )
        signs = np.where(mix64(np.arange(width)) & np.uint64(1), 1.0, -1.0)
        rotation = np.round(
            signs[:, None] * np.cos(angles) * math.sqrt(2 / padded_width) * GRID
        )
        normalized = np.round(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * GRID
        )
        rotated = np.round(normalized @ rotation / GRID).reshape(
            len(vectors), -1, self.block_width
        )
        return np.ascontiguousarray(rotated.swapaxes(0, 1))

    def _budget(self, blocks: int) -> int:
        """Return the squared search radius per block in grid units, padded for rounding error."""
        rounding_margin = 4 * blocks * self.block_width
        return math.ceil(
            (math.sqrt(2 - 2 * self.threshold) * GRID + rounding_margin) ** 2 / blocks
        )

    def _cells(
        self, points: np.ndarray, blocks: int, split_depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices, cell IDs and replica flags, splitting the axes round-robin."""
        radius_sq = self._budget(blocks)
        distribution = NormalDist(0, GRID / math.sqrt(blocks * self.block_width))
        row, home_cell = np.arange(len(points)), np.zeros(len(points), np.int64)
        cell, dist_sq = home_cell.copy(), np.zeros(len(points))
        for axis in range(min(split_depth, self.block_width)):
            num_bins = 1 << math.ceil((split_depth - axis) / self.block_width)
            splits = np.round(
                [
                    distribution.inv_cdf(bin_idx / num_bins)
                    for bin_idx in range(1, num_bins)
                ]
            )
            edges = np.concatenate([[-np.inf], splits, [np.inf]])
            home_cell = home_cell * num_bins + np.searchsorted(splits, points[:, axis])
            axis_radius = np.sqrt(np.maximum(radius_sq - dist_sq, 0)) + 1
            first_bin = np.searchsorted(splits, points[row, axis] - axis_radius)
            counts = (
                np.searchsorted(splits, points[row, axis] + axis_radius) - first_bin + 1
            )
            bin_idx = concat_ranges(first_bin, counts)
            row, cell, dist_sq = (
                np.repeat(values, counts) for values in (row, cell, dist_sq)
            )
            x = points[row, axis]
            gap = x - x.clip(edges[bin_idx], edges[bin_idx + 1])
            cell, dist_sq = cell * num_bins + bin_idx, dist_sq + gap**2
        mask = (cell >= home_cell[row]) & (dist_sq <= radius_sq)
        return row[mask], cell[mask], (cell > home_cell[row])[mask]


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert to doubles, scaling rows by powers of two to avoid overflow or underflow in norms."""
    matrix = as_matrix(vectors).astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _range_join(
    points: np.ndarray, radius_sq: int, partner_starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left and right indices and a mask of in-range pairs, sweeping along the last axis."""
    order = np.argsort(points[:, -1], kind="stable")
    sorted_coords = points[order, -1]
    radius = math.sqrt(radius_sq) + 1
    probe_rows = order[partner_starts[order] < len(points)]
    for offset in range(0, len(probe_rows), ROW_BATCH_SIZE):
        left = probe_rows[offset : offset + ROW_BATCH_SIZE]
        start, stop = np.searchsorted(
            sorted_coords, points[left[[0, -1]], -1] + [-radius, radius]
        )
        right = order[start:stop]
        pair_mask = _squared_distances(points[left], points[right]) <= radius_sq
        pair_mask &= right >= partner_starts[left, None]
        if pair_mask.any():
            yield _drop_unpaired(left, right, pair_mask)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = -2 * left @ right.T
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return distances


def _drop_unpaired(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = pair_mask.any(axis=1)
    columns = pair_mask.any(axis=0)
    return left[rows], right[columns], pair_mask[rows][:, columns]
