"""JSON Lines exports: a folder of UTF-8 files with one object or one array per line.

Keys follow the column order, nulls are written explicitly, booleans become 0 and 1, and non-ASCII
text is left unescaped. NaN becomes null. Sort order is preserved when the files are read in name
order. A single-row result is written as one object with no enclosing array.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
)

from tallyshelf.functions.numbers import finite_or_null, nan_to_null

_FAILFAST_OPTIONS = {"mode": "FAILFAST"}


class JsonLayout(StrEnum):
    OBJECTS = "json-objects"
    """``{"name": "lamp", "price": 9.5}``"""
    ARRAYS = "json-arrays"
    """``["lamp", 9.5]``"""


def write_json(
    df: DataFrame,
    path: str,
    layout: JsonLayout = JsonLayout.OBJECTS,
    finite_only: bool = False,
) -> StructType:
    """Write ``df`` as JSON Lines to a new folder and return the schema needed to read it back.

    JSON numbers cannot represent infinity. By default it is written as the string "Infinity",
    which round-trips. With ``finite_only`` it becomes null, for consumers that expect only numbers.
    """
    export_df = df.select(
        [_prepare_export_column(field, finite_only) for field in df.schema]
    )
    if layout == JsonLayout.OBJECTS:
        export_df.write.json(path, ignoreNullFields=False, compression="none")
    else:
        elements = F.concat_ws(",", *map(_encode_json_value, export_df.columns))
        line = F.concat(F.lit("["), elements, F.lit("]"))
        export_df.select(line).write.text(path, compression="none")
    return export_df.schema


def read_json(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    layout: JsonLayout = JsonLayout.OBJECTS,
    line_column: str | None = None,
) -> DataFrame:
    """Read a JSON Lines export, optionally including each raw line as ``line_column``.

    A malformed line fails the job.
    """
    if layout == JsonLayout.OBJECTS and not line_column:
        return spark.read.json(paths, schema, **_FAILFAST_OPTIONS)
    columns = parse_line("value", schema, layout)
    if line_column:
        columns.append(F.col("value").alias(line_column))
    return spark.read.text(paths).select(columns)


def parse_line(
    line: Column | str, schema: StructType, layout: JsonLayout
) -> list[Column]:
    """Parse an exported JSON line into one column per schema field."""
    if layout == JsonLayout.ARRAYS:
        elements = F.from_json(line, "array<string>", _FAILFAST_OPTIONS)
        values = [
            elements[index].cast(field.dataType) for index, field in enumerate(schema)
        ]
    else:
        record = F.from_json(line, schema, _FAILFAST_OPTIONS)
        values = [record[name] for name in schema.names]
    return [value.alias(name) for value, name in zip(values, schema.names)]


def _encode_json_value(column: str) -> Column:
    """Encode a value as JSON by serializing a single-element array and stripping the brackets.

    Spark arrays cannot mix element types, so each value is encoded separately.
    """
    array_json = F.to_json(F.array(column))
    return F.substr(array_json, F.lit(2), F.length(array_json) - 2)


def _prepare_export_column(field: StructField, finite_only: bool) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, BooleanType):
        return column.cast("int").alias(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return (finite_or_null(column) if finite_only else nan_to_null(column)).alias(
            field.name
        )
    return column
