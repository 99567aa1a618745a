"""Decode pickle and MessagePack files into arrays of records.

Spark has no reader for either format. Python only decodes them here, one file at a time, and
returns every value as a string. Casting and validation are left to Spark expressions.
"""

import io
import pickle
import pickletools
import struct
import sys
from collections.abc import Callable, Collection, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# MessagePack type bytes that are followed by a number, mapped to its big-endian struct format.
NUMBER_FORMATS = {
    0xCA: ">f",
    0xCB: ">d",
    0xCC: ">B",
    0xCD: ">H",
    0xCE: ">I",
    0xCF: ">Q",
    0xD0: ">b",
    0xD1: ">h",
    0xD2: ">i",
    0xD3: ">q",
}
# Type bytes of length-prefixed values, mapped to the kind of value and the prefix size in bytes.
SIZED_KINDS = {
    0xC4: ("bin", 1),
    0xC5: ("bin", 2),
    0xC6: ("bin", 4),
    0xC7: ("ext", 1),
    0xC8: ("ext", 2),
    0xC9: ("ext", 4),
    0xD9: ("str", 1),
    0xDA: ("str", 2),
    0xDB: ("str", 4),
    0xDC: ("array", 2),
    0xDD: ("array", 4),
    0xDE: ("map", 2),
    0xDF: ("map", 4),
}
# Type bytes that start an array.
ARRAY_TAGS = {*range(0x90, 0xA0), 0xDC, 0xDD}
# Type bytes that encode a constant and have no payload.
CONSTANTS = {0xC0: None, 0xC2: False, 0xC3: True}
# Records need only two levels. Containers beyond this depth are validated but decoded as empty.
MAX_NESTING_DEPTH = 32
# Integers with more bits than this overflow a float.
FLOAT_BITS = 1024
# Records converted to Arrow at a time. Python objects take about ten times their encoded size.
SLICE_RECORDS = 1000
# Flush decoded files to Spark once their Arrow buffers reach this size.
BATCH_BYTES = 1024 * 1024


def decode_records(
    content: Column | str,
    decode: Callable[[bytes], object],
    record_type: DataType,
    untyped: Collection[str] = (),
) -> Column:
    """Decode each file into structs or maps of strings, or null if it is not a list of maps.

    For ``untyped`` keys, strings are prefixed with a colon and null becomes the string ``null``.
    """
    file_type = ArrayType(record_type)
    arrow_type = to_arrow_type(file_type)

    @F.arrow_udf(file_type)
    def decode_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _batch_arrays(
                _build_file_row(
                    _iter_records(file.as_py(), decode, untyped), arrow_type
                )
                for file in batch
            )

    return decode_files(content)


def decode_pickle(content: bytes) -> object:
    """Decode a single pickled value of plain data. Globals are rejected, so no code is executed."""
    # The unpickler allocates memory for any length or memo index it reads, so one corrupt byte can
    # allocate gigabytes and get the worker killed. Scan the opcodes first, which has no such risk.
    stream = io.BytesIO(content)
    for opcode, argument, _ in pickletools.genops(stream):
        if opcode.name in ("PUT", "LONG_BINPUT") and argument > len(content):
            raise ValueError("A memo index is larger than the pickle")
    if stream.read(1):
        raise ValueError("Bytes follow the end of the pickle")
    return _RestrictedUnpickler(io.BytesIO(content)).load()


def decode_message_pack(content: bytes) -> object:
    """Decode a single-value MessagePack document. Extension values are returned as raw bytes."""
    value, end = _unpack(content, 0, MAX_NESTING_DEPTH)
    if end != len(content):
        raise ValueError("The document does not end with its value")
    return value


def message_pack_items(content: bytes) -> Iterator[object]:
    """Lazily yield the items of a MessagePack array. Corrupt data raises only when reached."""
    if content[0] not in ARRAY_TAGS:
        raise ValueError("The document is not an array")
    indices, offset = _unpack(content, 0, -1)
    for _ in indices:
        item, offset = _unpack(content, offset, MAX_NESTING_DEPTH - 1)
        yield item
    if offset != len(content):
        raise ValueError("The document does not end with its array")


class _UnreadableFileError(Exception):
    """Raised when a file cannot be decoded as exactly one complete list of maps."""


class _RestrictedUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        raise pickle.UnpicklingError(f"The pickle names {module}.{name}")


def _batch_arrays(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Concatenate arrays in order, yielding a batch whenever it reaches ``BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.get_total_buffer_size()
        if buffered_bytes >= BATCH_BYTES:
            yield _concat_arrays(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _concat_arrays(buffer)


def _concat_arrays(arrays: list[pa.Array]) -> pa.Array:
    """Concatenate arrays. A single array, which may hold a large file, is not copied."""
    return arrays[0] if len(arrays) == 1 else pa.concat_arrays(arrays)


def _build_file_row(records: Iterator[dict], file_type: pa.ListType) -> pa.Array:
    """Build one row containing all records of a file, or null if the file is unreadable."""
    slices = [pa.array([], file_type.value_type)]
    try:
        while batch := list(islice(records, SLICE_RECORDS)):
            slices.append(pa.array(batch, file_type.value_type))
    except _UnreadableFileError:
        return pa.array([None], file_type)
    values = pa.concat_arrays(slices)
    return pa.ListArray.from_arrays([0, len(values)], values, file_type)


def _iter_records(
    content: bytes, decode: Callable[[bytes], object], untyped: Collection[str]
) -> Iterator[dict]:
    try:
        records = decode(content)
        if not isinstance(records, list | Iterator):
            raise TypeError("The file is not a list")
        for record in records:
            if type(record) is not dict:
                raise TypeError("A record is not a map")
            pairs = record.items()
            yield {
                key: _serialize_value(value, key in untyped)
                for key, value in pairs
                if _is_valid_field_name(key)
            }
    except Exception as error:
        # Corrupt input can make the unpickler raise almost any exception.
        raise _UnreadableFileError from error


def _is_valid_field_name(key: object) -> bool:
    return type(key) is str and (key.isascii() or _serialize_value(key).decode() == key)


def _serialize_value(value: object, is_untyped: bool = False) -> bytes | str | None:
    value_type = type(value)
    if value_type is str:
        # Pickled strings may contain lone surrogates, which are invalid in UTF-8.
        return (":" + value if is_untyped else value).encode(errors="replace")
    if value_type is int and value.bit_length() > FLOAT_BITS:
        return "inf" if value > 0 else "-inf"
    if value_type in (int, float, bool):
        return str(value).lower()
    if value is None:
        return "null" if is_untyped else None
    # No field is nested, and a pickle's nested values may be cyclic or exponentially large.
    return "[]"


def _unpack(data: bytes, at: int, remaining_depth: int) -> tuple[object, int]:
    """Decode the value at offset ``at`` and return it with the next offset.

    If ``remaining_depth`` is zero, a container is skipped. If it is negative, only the container's
    header is read, and the returned value is a range over the number of values that follow.
    """
    tag = data[at]
    at += 1
    if 0xA0 <= tag <= 0xBF:
        kind, size = "str", tag - 0xA0
    elif tag <= 0x7F:
        return tag, at
    elif tag <= 0x9F:
        kind = "map" if tag <= 0x8F else "array"
        size = tag & 0x0F
    elif tag >= 0xE0:
        return tag - 0x100, at
    elif struct_format := NUMBER_FORMATS.get(tag):
        return struct.unpack_from(struct_format, data, at)[0], at + struct.calcsize(
            struct_format
        )
    elif tag in CONSTANTS:
        return CONSTANTS[tag], at
    elif 0xD4 <= tag <= 0xD8:
        kind, size = "ext", 1 << (tag - 0xD4)
    else:
        kind, prefix_size = SIZED_KINDS[tag]
        size = int.from_bytes(data[at : at + prefix_size], "big")
        at += prefix_size

    if kind == "str":
        return data[at : at + size].decode(), at + size
    if kind in ("bin", "ext"):
        end = at + size + (kind == "ext")
        return data[at:end], end
    if remaining_depth <= 0:
        count = size * 2 if kind == "map" else size
        return (
            (range(count), at)
            if remaining_depth < 0
            else ([], _skip_values(data, at, count))
        )
    if kind == "map":
        entries = {}
        for _ in range(size):
            key, at = _unpack(data, at, remaining_depth - 1)
            # List and map keys are unhashable and are never valid field names.
            entries[None if type(key) in (list, dict) else key], at = _unpack(
                data, at, remaining_depth - 1
            )
        return entries, at
    items = []
    for _ in range(size):
        item, at = _unpack(data, at, remaining_depth - 1)
        items.append(item)
    return items, at


def _skip_values(data: bytes, at: int, count: int) -> int:
    """Skip ``count`` values of any nesting depth and return the next offset."""
    while count:
        value, at = _unpack(data, at, -1)
        count += len(value) - 1 if type(value) is range else -1
    return at
