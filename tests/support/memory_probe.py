"""Measure a Python worker's memory usage while it decodes files."""

import sys
import tracemalloc
from collections.abc import Sequence

import pyarrow as pa

from tallyshelf.sources.formats import BinaryList

MAX_OBJECTS = 20_000
MAX_ARROW_BYTES = 8 * 1024 * 1024


def with_memory_probe(file_format: BinaryList, key: str) -> BinaryList:
    """Wrap a format to report worker memory usage under ``key`` in each file's first record."""
    decode = file_format.decode

    def decode_with_memory_sample(content: bytes) -> list[dict]:
        sample = f"{sys.getallocatedblocks()} {pa.total_allocated_bytes()}"
        first, *rest = decode(content)
        return [{**first, key: sample}, *rest]

    return BinaryList(decode_with_memory_sample)


def with_peak_memory_tracing(file_format: BinaryList, key: str) -> BinaryList:
    """Wrap a format to trace Python memory allocations for each file.

    An empty file yields one record with the previous file's peak usage, in bytes, under ``key``.
    """
    decode = file_format.decode

    def decode_or_report(content: bytes) -> object:
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        if not content:
            return [{key: peak_bytes}]
        tracemalloc.start()
        return decode(content)

    return BinaryList(decode_or_report)


def assert_memory_stable(samples: Sequence[str]) -> None:
    """Assert that growth in Python objects and Arrow memory since the first sample is bounded."""
    object_counts, arrow_bytes = zip(*(map(int, sample.split()) for sample in samples))
    assert max(object_counts) - object_counts[0] < MAX_OBJECTS
    assert max(arrow_bytes) - arrow_bytes[0] < MAX_ARROW_BYTES
