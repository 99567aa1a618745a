"""NumPy and Arrow helpers for the work inside tasks.

Rows of varying length are held flat, with ``bounds``: row ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are worked on this many bytes at a time, which bounds the temporary arrays.
CHUNK_BYTES = 2 * 1024 * 1024


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each flat value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The positions from each start, as many as its length says, end to end."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row; 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled])
    return sums


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbouring keys."""
    changes = np.ones(len(keys) + 1, bool)
    changes[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(changes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into 64 bits, with the constants of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def byte_lookup_table(members: Iterable[int]) -> np.ndarray:
    """For each byte value, whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary array and their bounds. Nulls are empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each row's values as their raw bytes, without a copy."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary_array(
    rows: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds that ``binary_rows`` was given."""
    data, bounds = flatten_bytes(rows)
    return data.view(dtype), bounds // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Slices of a text or binary array of about ``CHUNK_BYTES``. No value is cut."""
    _, bounds = flatten_bytes(values)
    for start, stop in pairwise(run_bounds(bounds[:-1] // CHUNK_BYTES).tolist()):
        yield slice(start, stop)


def chunked_udf(
    function: Callable[..., pa.Array], sql_type: str
) -> Callable[..., Column]:
    """An Arrow UDF that calls ``function`` once for each chunk of its first column."""

    def in_chunks(*columns: pa.Array) -> pa.Array:
        parts = [
            function(*(column[rows] for column in columns))
            for rows in chunk_slices(columns[0])
        ]
        return pa.concat_arrays(parts)

    in_chunks.__name__ = function.__name__
    return F.arrow_udf(in_chunks, sql_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by an integer ``key`` so that no key spans two of them.

    Small groups share a batch of about ``CHUNK_BYTES``, which spares a call for each. The caller
    bounds the size of a group.
    """
    held, held_bytes, last_key = [], 0, None
    for batch in batches:
        keys = numbers(batch[key])
        for start, stop in pairwise(run_bounds(keys).tolist()):
            if held_bytes >= CHUNK_BYTES and keys[start] != last_key:
                yield pa.concat_batches(held)
                held, held_bytes = [], 0
            held.append(batch[start:stop])
            held_bytes += held[-1].nbytes
            last_key = keys[start]
    if held:
        yield pa.concat_batches(held)
