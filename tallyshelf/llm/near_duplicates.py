"""Near-duplicate text detection using SetSketch LSH with exact Jaccard verification.

1. Sketch each text. Link texts with identical shingle sets and keep one representative.
2. Bucket texts by LSH bands of registers. A text's leader is the most frequent minimum id across
   its buckets. Compare each text with its leader and that leader's other followers. This finds
   nearly all edges in time linear in the size of a duplicate group.
3. Screen buckets that still span multiple components, using only the registers.
4. Verify the remaining candidates, unless they are already connected.

Each comparison computes a maximum-likelihood similarity estimate, then the exact set intersection.
Buckets are never capped and pairs are never materialized: tasks process tiles and return spanning
forests.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.arrays import (
    to_binary_array,
    chunked_udf,
    from_binary_array,
    mix64,
    numbers,
    concat_ranges,
    row_sums,
    run_bounds,
)
from tallyshelf.llm.documents import (
    document_key,
    anti_join_keys,
    semi_join_keys,
    unique_column_name,
)
from tallyshelf.llm.set_sketch import (
    REGISTER_TYPE,
    REGISTERS,
    band_width,
    estimate_jaccard,
    sketch_sets,
)
from tallyshelf.llm.shingles import IntersectionCounter, shingle_sets
from tallyshelf.llm.tiles import OPEN, map_tiles, partner_ranges, assign_tiles
from tallyshelf.operators.components import connected_components, union_components
from tallyshelf.operators.skew import lookup_join
from tallyshelf.storage.scratch import materialize

SKETCH_SCHEMA = "n_shingles long, set_hash long, set_check long, registers binary"
FINGERPRINT_COLUMNS = ["set_hash", "set_check"]
EDGE_SCHEMA = "a long, b long"
SKETCH_BYTES = REGISTERS * REGISTER_TYPE.itemsize
PAIR_BATCH_SIZE = 8192
# A pair is verified exactly unless its estimate is this many standard errors below the threshold.
ERROR_MARGIN_SIGMAS = 5.0

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each text is represented as its set of ``shingle_words``-word shingles after ASCII lowercasing;
    a shorter text yields one shingle. Texts are linked if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the minimum id in the connected component, and that document
    is marked ``kept``. There are no false positives. The false negative rate is about ``miss_rate``
    at the threshold and far lower for more similar pairs. Each task compares two blocks of about
    ``block_bytes`` at a time and needs memory proportional to the longest text.

    Rows with no words or a null ``doc_id`` are never linked and are kept. Rows that share an id
    count as one document with the edges of all its texts, and each appears in the output. Other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("The threshold must lie in (0, 1], and a shingle needs a word")
    matcher = _SimilarityMatcher(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text")
    sketched = texts.select(
        "node", chunked_udf(matcher.sketch, SKETCH_SCHEMA)("text").alias("sketch")
    )
    sketches = materialize(sketched.select("node", "sketch.*"), "sketches")

    valid_sketches = sketches.filter(
        F.col("node").isNotNull() & (F.col("n_shingles") > 0)
    )
    distinct_sketches, duplicate_edges = _deduplicate_sketches(valid_sketches)
    buckets = _find_shared_buckets(distinct_sketches, band_width(threshold, miss_rate))
    leaders = buckets.groupBy("node").agg(
        F.mode("least", deterministic=True).alias("leader")
    )
    leaders = materialize(leaders, "leaders")
    texts = semi_join_keys(texts, F.col("node"), leaders.select("node"))
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + SKETCH_BYTES
    texts = materialize(texts.withColumn("weight", row_bytes), "candidate-texts")
    weights = texts.select("node", "weight")

    def find_edges(
        assignments: DataFrame, node_data: DataFrame, compare_fn: Callable
    ) -> DataFrame:
        return map_tiles(
            node_data.join(assignments.hint("shuffle_hash"), "node"),
            compare_fn,
            EDGE_SCHEMA,
        )

    follower_tiles = _assign_follower_tiles(leaders.join(weights, "node"), block_bytes)
    verified = connected_components(find_edges(follower_tiles, texts, matcher.confirm))
    members = buckets.select("node", "group", F.lit(SKETCH_BYTES).alias("weight"))
    candidates = find_edges(
        _assign_cross_component_tiles(members, verified, block_bytes),
        distinct_sketches,
        matcher.screen,
    )
    candidates = connected_components(candidates).withColumnRenamed(
        "component", "group"
    )
    edges = duplicate_edges.union(verified.toDF("a", "b"))
    if not candidates.isEmpty():
        candidate_tiles = _assign_cross_component_tiles(
            candidates.join(weights, "node"), verified, block_bytes
        )
        edges = edges.union(find_edges(candidate_tiles, texts, matcher.confirm))

    component = F.coalesce("component", "node")
    return sketches.join(connected_components(edges), "node", "left").select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row per group found by ``near_duplicate_groups``, preserving all columns.

    Rows with a null ``doc_id`` are keyed by a hash of their text. Among rows that share an id, at
    most one is kept: the one whose text sorts first.
    """
    key = document_key()
    groups = near_duplicate_groups(
        documents.select(key.alias("doc_id"), "text"), **options
    )
    duplicates = (
        groups.groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    duplicates = materialize(duplicates, "duplicates")
    unique_docs = anti_join_keys(documents, key, duplicates.select("doc_id"))
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    row_col = unique_column_name(documents, "row")
    first_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias(row_col)
    return unique_docs.union(
        semi_join_keys(documents, key, repeated_ids)
        .groupBy(key)
        .agg(first_row)
        .select(f"{row_col}.*")
    )


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return sketches deduplicated by shingle set, and edges from duplicates to the minimum id."""
    sets = sketches.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("node").alias("first"), F.count("*").alias("n")
    )
    representatives = materialize(sets.filter(F.col("n") > 1).drop("n"), "equal-sets")
    joined = lookup_join(
        sketches, representatives, FINGERPRINT_COLUMNS, ["node"], "left"
    )
    is_duplicate = (F.col("node") != F.col("first")).eqNullSafe(True)
    distinct_sketches = joined.filter(~is_duplicate).select(
        "node", "n_shingles", "registers"
    )
    edges = joined.filter(is_duplicate).select(
        F.col("node").alias("a"), F.col("first").alias("b")
    )
    return materialize(distinct_sketches, "distinct-sketches"), edges


def _find_shared_buckets(sketches: DataFrame, width: int) -> DataFrame:
    """Return each ``node`` in a shared LSH bucket (``group``) with its minimum id (``least``)."""
    band_bytes = width * REGISTER_TYPE.itemsize
    bands = sketches.withColumn(
        "band", F.explode(F.lit(list(range(REGISTERS // width))))
    )
    bucket = F.xxhash64(
        "band", F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    )
    members = bands.select("node", bucket.alias("group"))
    id_ranges = members.groupBy("group").agg(
        F.min("node").alias("least"), F.max("node").alias("most")
    )
    shared_buckets = materialize(
        id_ranges.filter(F.col("least") < F.col("most")).drop("most"), "shared-buckets"
    )
    shared_members = semi_join_keys(
        members, F.col("group"), shared_buckets.select("group")
    )
    return materialize(
        lookup_join(shared_members, shared_buckets, ["group"], ["node"]),
        "bucket-members",
    )


def _assign_follower_tiles(leaders: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each leader's followers into tiles, replicating the leader to every tile."""
    followers = leaders.filter(F.col("node") != F.col("leader"))
    block_counts = followers.groupBy("leader").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    block_counts = materialize(block_counts, "crowds")
    follower_block = F.pmod(F.xxhash64("node"), "blocks").alias("block")
    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    assignments = lookup_join(followers, block_counts, ["leader"], ["node"])
    assignments = assignments.select("node", "leader", follower_block)
    return assignments.union(
        block_counts.select("leader", "leader", all_blocks)
    ).select(
        "node",
        F.col("node").alias("component"),
        F.xxhash64("leader", "block").alias("tile"),
        F.lit(OPEN).alias("party"),
    )


def _assign_cross_component_tiles(
    members: DataFrame, components: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign tiles that cover every cross-component pair within each ``group``.

    The largest component in a group is passive (never compared with itself), so a few outliers
    among many duplicates require only one pass over the duplicates.
    """
    members = members.join(components, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    members = materialize(members, "members")
    component_sizes = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    group_sizes = component_sizes.groupBy("group").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.max("weight").alias("passive"),
        (F.sum("weight") - F.max("weight")).alias("active"),
    )
    mixed_groups = materialize(group_sizes.filter(F.col("active") > 0), "mixed-groups")
    group, node, component, active_bytes, passive_bytes = map(
        F.col, ("group", "node", "component", "active", "passive")
    )
    assignments = assign_tiles(
        group,
        node,
        component == F.col("largest"),
        active_bytes,
        passive_bytes,
        block_bytes,
    )
    return lookup_join(members, mixed_groups, ["group"], ["node"]).select(
        node, component, assignments
    )


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Similarity criteria and the executor-side sketching and comparison that apply them."""

    shingle_words: int
    threshold: Fraction

    def sketch(self, texts: pa.Array) -> pa.Array:
        shingles, bounds = shingle_sets(texts, self.shingle_words)
        registers = sketch_sets(shingles, bounds)
        columns = {
            "n_shingles": np.diff(bounds),
            "set_hash": row_sums(shingles, bounds).view(np.int64),
            "set_check": row_sums(mix64(shingles), bounds).view(np.int64),
            "registers": to_binary_array(
                registers.reshape(-1), np.arange(len(bounds)) * REGISTERS
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def screen(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        registers = from_binary_array(tiles["registers"], REGISTER_TYPE)[0].reshape(
            -1, REGISTERS
        )
        yield _spanning_forest(
            tiles, self._plausible(registers, numbers(tiles["n_shingles"]))
        )

    def confirm(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, bounds = shingle_sets(tiles["text"], self.shingle_words)
        sizes = np.diff(bounds)
        count_intersections = IntersectionCounter(
            shingles, bounds, numbers(tiles["tile"])
        )

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            intersection = count_intersections(left, right)
            return self._reaches(
                intersection, sizes[left] + sizes[right] - intersection
            )

        predicates = [
            *self._plausible(sketch_sets(shingles, bounds), sizes),
            is_similar,
        ]
        yield _spanning_forest(tiles, predicates)

    def _plausible(
        self, registers: np.ndarray, sizes: np.ndarray
    ) -> list[PairPredicate]:
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / REGISTERS)
        min_estimate = (
            float(self.threshold) - ERROR_MARGIN_SIGMAS * std_error - 2 / REGISTERS
        )

        def passes_size_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            a, b = sizes[left], sizes[right]
            return self._reaches(np.minimum(a, b), np.maximum(a, b))

        def passes_sketch_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            a, b = registers[left], registers[right]
            return estimate_jaccard(a, b, sizes[left], sizes[right]) >= min_estimate

        return [passes_size_filter, passes_sketch_filter]

    def _reaches(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (intersection > 0) & (intersection * denominator >= union * numerator)


def _spanning_forest(
    tiles: pa.RecordBatch, predicates: list[PairPredicate]
) -> pa.RecordBatch:
    """Return a spanning forest of the cross-component pairs that satisfy all ``predicates``.

    Pairs are evaluated in batches, skipping those that are already connected.
    """
    nodes = numbers(tiles["node"])
    components = numbers(tiles["component"])
    starts, stops = partner_ranges(tiles)
    counts = stops - starts
    roots = np.arange(len(nodes))
    for batch_start, batch_stop in pairwise(
        run_bounds(np.cumsum(counts) // PAIR_BATCH_SIZE)
    ):
        left = np.repeat(
            np.arange(batch_start, batch_stop), counts[batch_start:batch_stop]
        )
        right = concat_ranges(
            starts[batch_start:batch_stop], counts[batch_start:batch_stop]
        )
        mask = (components[left] != components[right]) & (roots[left] != roots[right])
        for predicate in predicates:
            left, right = left[mask], right[mask]
            mask = predicate(left, right)
        roots = union_components(roots, left[mask], right[mask])
    is_non_root = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots][is_non_root]})
