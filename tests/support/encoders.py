"""Serialize synthetic records in the source file formats."""

import struct
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so it can be read without a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_file_table(
    spark: SparkSession, *contents: str | bytes, first_id: int = 1
) -> DataFrame:
    sql_type = "STRING" if isinstance(contents[0], str) else "BINARY"
    rows = [(n, f"_file_{n}", content) for n, content in enumerate(contents, first_id)]
    return make_dataframe(
        spark, rows, f"file_id BIGINT, file_name STRING, content {sql_type}"
    )


def key_value_text(records: Iterable[dict], newline: str = "\r\n") -> str:
    return "".join(
        "".join(f"{key}::{value}{newline}" for key, value in record.items())
        + f"====={newline}"
        for record in records
    )


def message_pack(value) -> bytes:
    """Serialize a value as MessagePack using the widest encoding for each type.

    Narrower encodings are tested separately with byte literals.
    """
    match value:
        case None:
            return b"\xc0"
        case bool():
            return b"\xc3" if value else b"\xc2"
        case int():
            return struct.pack(">Bq", 0xD3, value)
        case float():
            return struct.pack(">Bd", 0xCB, value)
        case str():
            return struct.pack(">BI", 0xDB, len(value.encode())) + value.encode()
        case list():
            return struct.pack(">BI", 0xDD, len(value)) + b"".join(
                map(message_pack, value)
            )
        case dict():
            entries = (
                message_pack(key) + message_pack(item) for key, item in value.items()
            )
            return struct.pack(">BI", 0xDF, len(value)) + b"".join(entries)
    raise TypeError(value)
