"""Resample sources to target weights using balanced sampling.

If a source's target is 1.3 times its size, every document is included once, and a second time with
probability 0.3. The cube method samples these extra copies so that both the word count and the
document count match their expected values: Deville and Tille, "Efficient balanced sampling: the
cube method", Biometrika 2004.

The flight phase runs in parallel on blocks of a source and leaves at most two undecided documents
per block. These are merged into new blocks and the phase repeats until only a few per source
remain. The landing phase then evaluates every possible rounding of their probabilities.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.arrays import (
    mix64,
    numbers,
    row_indices,
    concat_ranges,
    run_bounds,
    rebatch_by_key,
)
from tallyshelf.llm.documents import unique_column_name
from tallyshelf.llm.words import WORD_PATTERN
from tallyshelf.operators.relational import union_all
from tallyshelf.operators.row_ids import assign_row_ids
from tallyshelf.operators.skew import lookup_join
from tallyshelf.storage.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]
# Probabilities within this tolerance of 0 or 1 are treated as decided.
TOLERANCE = 1e-9
# Two balancing constraints can leave two rows undecided. Passing more rows to the landing phase
# reduces its rounding error.
BALANCED_TOTALS, LANDING_ROWS = 2, 8


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The ``None`` key matches documents with a null source."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(default))
    )


def cycling_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = assign_row_ids(
            sources, [F.asc_nulls_last("source")], "rank", first_id=0
        )
        return ranked.withColumn(
            "weight", F.lit(list(cycle))[F.col("rank") % len(cycle)]
        )

    return add_weights


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    block_rows: int = 4096,
) -> DataFrame:
    """Compute how many ``copies`` of each row of ``documents`` to include in the mix.

    A fraction ``share`` of the total word count is allocated to the sources by weight. Each
    ``target`` is capped at ``max_repeats`` times its ``source_size``, and the excess is
    redistributed to the other sources. ``size`` is a row's word count, and ``taken`` is
    ``size * copies``. Documents are never split, so a source deviates from its target by at most
    half of its longest document. The result is deterministic for the same rows and ``seed``.

    Null text counts as zero words, a null ``source`` is treated as a separate source, and sources
    with no words are not sampled. Rows with identical ``doc_id``, ``source`` and ``text`` share a
    ``row_hash`` and are sampled as one unit, like a single longer document. ``doc_id`` may be null.
    Other columns are ignored, and empty input returns no rows.
    """
    if block_rows < 4:
        raise ValueError("A block must hold the undecided rows of at least two others")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    rows = documents.select(
        "doc_id", "source", size.alias("size"), _row_hash().alias("row_hash")
    )
    units = rows.groupBy(*rows.columns).agg(F.count("*").alias("rows"))
    # Arrays containing null compare equal, so wrapping the source gives a null-safe join key.
    units = materialize(units, "mix-units").withColumn("key", F.array("source"))
    sources = units.groupBy("key", "source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.ceil(F.count("*") / block_rows).alias("blocks"),
    )
    sources = _with_targets(
        weights(materialize(sources, "mix-sources")), share, max_repeats
    )

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    base_copies = F.floor(rate + TOLERANCE)
    row_seed = F.xxhash64("row_hash", F.lit(seed))
    source_stats = sources.select("key", "source_size", "target", "blocks")
    candidates = lookup_join(units, source_stats, ["key"], ["row_hash"]).withColumns(
        {
            "copies": base_copies,
            "chance": rate - base_copies,
            "luck": row_seed,
            "block": F.pmod(row_seed, "blocks"),
        }
    )
    max_blocks = sources.agg(F.max("blocks")).first()[0] or 1
    copies = F.col("copies") + F.round("chance").cast("long")
    return (
        _draw_balanced_sample(candidates, max_blocks, block_rows // 2)
        .withColumn("each", F.explode(F.sequence(F.lit(1), "rows")))
        .withColumns({"copies": copies, "taken": copies * F.col("size")})
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "copies",
            "source",
            "row_hash",
        )
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``documents`` as specified by ``plan_mix``, preserving all columns."""
    key_col = unique_column_name(documents, "key")
    copies_col = unique_column_name(documents, "copies")
    sampled = plan.filter(F.col("copies") > 0).select(
        F.struct("doc_id", "row_hash").alias(key_col), F.col("copies").alias(copies_col)
    )
    keyed = documents.withColumn(
        key_col, F.struct("doc_id", _row_hash().alias("row_hash"))
    )
    # Use a shuffle hash join to avoid sorting the document text.
    joined = keyed.join(
        materialize(sampled.distinct(), "mix-plan").hint("shuffle_hash"), key_col
    )
    return joined.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)


def run_flight_phase(
    probs: np.ndarray,
    balancing_vars: np.ndarray,
    block_ids: np.ndarray,
    seeds: np.ndarray,
    spare: np.ndarray,
) -> None:
    """Round probabilities to 0 or 1 in place until at most ``spare`` per block are undecided.

    ``balancing_vars`` holds each row's contribution to the two balanced totals, and ``seeds`` its
    random seed. For three rows, the cross product of these contributions gives a direction that
    preserves both totals. A zero-mean random step in that direction decides at least one row and
    leaves the expected probabilities unchanged. The update is vectorized over all triples.
    """
    for iteration in count():
        is_decided = np.abs(probs - np.round(probs)) <= TOLERANCE
        probs[is_decided] = np.round(probs[is_decided])
        undecided = np.flatnonzero(~is_decided)
        bounds = run_bounds(block_ids[undecided])
        remaining = np.diff(bounds)
        block_starts = bounds[:-1]
        num_triples = np.clip(
            remaining - spare[undecided[block_starts]], 0, remaining // 3
        )
        triples = undecided[concat_ranges(block_starts, 3 * num_triples)].reshape(-1, 3)
        if not len(triples):
            return
        doc_counts = balancing_vars[triples, 0]
        word_counts = balancing_vars[triples, 1]
        direction = np.cross(doc_counts, word_counts)
        # For equal-sized rows, preserving the document count also preserves the word count.
        is_collinear = ~direction.any(axis=1)
        direction[is_collinear] = np.cross(doc_counts[is_collinear], [0, 0, 1])

        current = probs[triples]
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        uniform = mix64(seeds[triples].sum(axis=1) + iteration) / 2.0**64
        step = np.where(
            uniform * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        probs[triples] = current + step[:, None] * direction


def run_landing_phase(
    probs: np.ndarray,
    balancing_vars: np.ndarray,
    block_ids: np.ndarray,
    is_final: np.ndarray,
) -> None:
    """Round each final block's undecided probabilities in place, minimizing word count error.

    Only roundings that keep the row count within two of its expected value are considered.
    """
    undecided = np.flatnonzero(is_final & (probs > 0) & (probs < 1))
    bounds = run_bounds(block_ids[undecided])
    indices = row_indices(bounds), concat_ranges(0, np.diff(bounds))
    block_probs, word_counts = np.zeros((2, len(bounds) - 1, LANDING_ROWS))
    block_probs[indices], word_counts[indices] = (
        probs[undecided],
        balancing_vars[undecided, 1],
    )
    roundings = np.arange(1 << LANDING_ROWS) >> np.arange(LANDING_ROWS)[:, None] & 1

    def compute_errors(values: np.ndarray) -> np.ndarray:
        return np.abs(
            values @ roundings - (values * block_probs).sum(axis=1, keepdims=True)
        )

    row_errors = compute_errors(block_probs > 0)
    best = np.lexsort(
        (
            row_errors,
            compute_errors(word_counts),
            row_errors > BALANCED_TOTALS - TOLERANCE,
        )
    )[:, 0]
    probs[undecided] = roundings.T[best][indices]


def _row_hash() -> Column:
    return F.xxhash64("doc_id", F.isnull("source"), "source", F.isnull("text"), "text")


def _with_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add a ``target`` word count, iteratively redistributing the excess of capped sources.

    Each iteration collects only one row to the driver, so this scales to any number of sources.
    """
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        updated = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if updated <= words_per_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = updated


def _draw_balanced_sample(
    candidates: DataFrame, max_blocks: int, fan_in: int
) -> DataFrame:
    """Resolve every row's ``chance`` to 0 or 1. Each pass merges ``fan_in`` blocks into one."""
    decided_dfs = []
    while True:
        keyed = candidates.withColumn("flight", F.xxhash64("key", "block"))
        sampled = (
            keyed.repartition("flight")
            .sortWithinPartitions("flight", "luck", "doc_id")
            .mapInArrow(_run_flight_phase_on_batches, keyed.schema)
        )
        if max_blocks == 1:
            return union_all([*decided_dfs, sampled])
        sampled = materialize(sampled, "mix-flight")
        is_decided = F.col("chance").isin(0.0, 1.0)
        decided_dfs.append(sampled.filter(is_decided))
        candidates = sampled.filter(~is_decided).withColumns(
            {
                "block": F.floor(F.col("block") / fan_in),
                "blocks": F.ceil(F.col("blocks") / fan_in),
            }
        )
        max_blocks = math.ceil(max_blocks / fan_in)


def _run_flight_phase_on_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "flight"):
        row_counts, sizes, block_ids, seeds = (
            numbers(batch[c]) for c in ("rows", "size", "flight", "luck")
        )
        balancing_vars = np.column_stack([row_counts, row_counts * sizes]).astype(float)
        probs = numbers(batch["chance"]).copy()
        is_final = numbers(batch["blocks"]) == 1
        run_flight_phase(
            probs,
            balancing_vars,
            block_ids,
            seeds,
            np.where(is_final, LANDING_ROWS, BALANCED_TOTALS),
        )
        run_landing_phase(probs, balancing_vars, block_ids, is_final)
        # Adding 0.0 normalizes -0.0 to 0.0.
        yield batch.set_column(
            batch.schema.names.index("chance"), "chance", pa.array(probs + 0.0)
        )
