"""Pack documents into training sequences of multiple context lengths.

Based on Yao et al., "Hierarchical Balance Packing", 2025. Each document is assigned to the shortest
tier that fits it. Tiers are packed from longest to shortest, and unused space in their windows is
filled from the shorter tiers. Sequences with the same tier and similar attention cost are then
batched into training steps to balance load across devices.

Documents are hash-partitioned into size-bounded groups that are packed independently. This
interleaves the sources and spreads out copies of the same document.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    chunk_slices,
    flatten_bytes,
    from_binary_array,
    row_indices,
    concat_ranges,
    row_sums,
    run_bounds,
)
from tallyshelf.llm.tokenizer import OUTPUT_ID_DTYPE, TextEncoder
from tallyshelf.session import get_shuffle_partitions

PIECE_SCHEMA = (
    "doc_id long, row_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, window long, step_id long, device long"
)
# Row, sequence and step ids contain the partition id, shifted left by this many bits.
TASK_SHIFT = 36
# This many documents justify a separate task, regardless of their length.
MIN_DOCUMENTS_PER_TASK = 2048


class Piece(NamedTuple):
    length: int
    document: int
    start: int


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    tiers: Sequence[int] = (128, 256, 512, 1024),
    step_tokens: int = 32 * 1024,
    devices: int = 8,
    group_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its sequence and step.

    ``start`` and ``length`` locate the piece within its document's ``doc_tokens`` tokens, and
    ``ids`` stores its token ids as little-endian unsigned 32-bit integers. The piece begins at
    ``offset`` in sequence ``sequence_id``, whose tier is ``window``. Every sequence fills its
    window exactly, except the last in each group of about ``group_bytes`` of token ids. Each
    sequence is assigned to ``device`` in training step ``step_id``. A step has ``step_tokens``
    tokens, except the last step of each tier in a group.

    Null or empty text yields only the end token, and long text spans as many windows as needed.
    Every row is packed, including duplicates and rows with a null ``doc_id``; ``row_id``
    distinguishes them. Other columns are ignored, and empty input returns no rows. Input order
    does not affect the result, provided rows with the same ``doc_id`` are contiguous.
    """
    tiers = sorted(tiers)
    if not tiers or tiers[0] < 1 or step_tokens < tiers[-1]:
        raise ValueError(
            "Tiers must be positive, and a step must hold the longest of them"
        )
    num_partitions = _task_count(documents, group_bytes)
    dtype = encoder.dtype

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_doc_id, copy_index = None, -1
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        ):
            copy_indices = []
            for doc_id in chunk["doc_id"].to_pylist():
                prev_doc_id, copy_index = doc_id, (
                    copy_index + 1 if doc_id == prev_doc_id else 0
                )
                copy_indices.append(copy_index)
            ids = encoder.encode(chunk["text"])
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "copy": copy_indices, "ids": ids}
            )

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << TASK_SHIFT
        for group in _rebatch_by_size(batches, group_bytes):
            ids, bounds = from_binary_array(group["ids"], dtype)
            doc_tokens = np.diff(bounds)
            windows, sequences = fill_windows(doc_tokens.tolist(), tiers)
            length, doc_index, start = np.array(
                [p for pieces in sequences for p in pieces]
            ).T
            seq_bounds = lengths_to_bounds([len(pieces) for pieces in sequences])
            seq_index = row_indices(seq_bounds)
            piece_bounds = lengths_to_bounds(length)
            step, device = plan_steps(
                windows, row_sums(length**2, seq_bounds), step_tokens, devices
            )
            packed = ids[concat_ranges(bounds[doc_index] + start, length)].astype(
                OUTPUT_ID_DTYPE
            )
            yield pa.record_batch(
                {
                    "doc_id": group["doc_id"].take(doc_index),
                    "row_id": base_id + doc_index,
                    "start": start,
                    "length": length,
                    "ids": to_binary_array(packed, piece_bounds),
                    "doc_tokens": doc_tokens[doc_index],
                    "sequence_id": base_id + seq_index,
                    "offset": piece_bounds[:-1] - piece_bounds[seq_bounds[seq_index]],
                    "window": windows[seq_index],
                    "step_id": base_id + step[seq_index],
                    "device": device[seq_index],
                }
            )
            base_id += len(length)

    return (
        documents.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        .mapInArrow(tokenize, "doc_id long, copy long, ids binary")
        .withColumn("luck", F.xxhash64("doc_id", "copy", "ids"))
        .repartition(num_partitions, "luck")
        # Sort so that packing is deterministic across task retries.
        .sortWithinPartitions("luck", "doc_id")
        .mapInArrow(pack_groups, PIECE_SCHEMA)
    )


def fill_windows(
    lengths: list[int], tiers: list[int]
) -> tuple[np.ndarray, list[list[Piece]]]:
    """Bin-pack documents of the given lengths and return each sequence's window size and pieces.

    The longest pending piece starts a window in its tier. The remaining space is filled greedily
    with the longest pieces that fit, first from the same tier and then from shorter ones. If none
    fits, the shortest piece is split and its remainder is requeued.
    """
    max_window = tiers[-1]
    sequences = [
        [Piece(max_window, doc_index, start)]
        for doc_index, length in enumerate(lengths)
        for start in range(0, length - max_window + 1, max_window)
    ]
    windows = [max_window] * len(sequences)
    pending = sorted(
        Piece(remainder, doc_index, length - remainder)
        for doc_index, length in enumerate(lengths)
        if (remainder := length % max_window)
    )
    while pending:
        pieces = [pending.pop()]
        windows.append(tiers[bisect_left(tiers, pieces[0].length)])
        free_space = windows[-1] - pieces[0].length
        while free_space and pending:
            if num_fitting := bisect_left(pending, (free_space + 1,)):
                pieces.append(pending.pop(num_fitting - 1))
            else:
                length, doc_index, start = pending.pop(0)
                pieces.append(Piece(free_space, doc_index, start))
                insort(
                    pending, Piece(length - free_space, doc_index, start + free_space)
                )
            free_space -= pieces[-1].length
        sequences.append(pieces)
    return np.array(windows), sequences


def plan_steps(
    windows: np.ndarray, costs: np.ndarray, step_tokens: int, devices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each sequence to a training step and a device based on its attention cost.

    Each step contains sequences with the same window size and similar cost, distributed across
    the devices in snake order.
    """
    order = np.lexsort((-costs, windows))
    rank_in_tier = concat_ranges(0, np.diff(run_bounds(windows[order])))
    rank_in_step = rank_in_tier % (step_tokens // windows[order])
    cycle_position = rank_in_step % (2 * devices)
    step_ids = np.empty_like(order)
    device_ids = np.empty_like(order)
    step_ids[order] = np.cumsum(rank_in_step == 0) - 1
    device_ids[order] = np.minimum(cycle_position, 2 * devices - 1 - cycle_position)
    return step_ids, device_ids


def _task_count(documents: DataFrame, group_bytes: int) -> int:
    """Return the shuffle partition count, reduced if the input cannot fill one group per task.

    Counting rows does not scan the text column, so a large corpus is read only for tokenization.
    """
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    if documents.count() >= num_partitions * MIN_DOCUMENTS_PER_TASK:
        return num_partitions
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    return min(math.ceil(text_bytes / group_bytes), num_partitions)


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], group_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``group_bytes`` of token ids, independent of input batch sizes."""
    buffer, remaining_bytes = [], group_bytes
    for batch in batches:
        _, bounds = flatten_bytes(batch["ids"])
        start = 0
        while (
            stop := int(np.searchsorted(bounds, bounds[start] + remaining_bytes))
        ) < len(bounds):
            yield pa.concat_batches([*buffer, batch[start:stop]])
            buffer = []
            remaining_bytes = group_bytes
            start = stop
        if start < len(batch):
            buffer.append(batch[start:])
            remaining_bytes -= bounds[-1] - bounds[start]
    if buffer:
        yield pa.concat_batches(buffer)
