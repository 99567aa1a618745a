"""The four supported input formats, and scans that parse their files into records.

Files are parsed in parallel, one file per row. Every scan returns ``file_id``, ``file_name`` and
``record_no``, the record's 1-based position in its file.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallyshelf.functions.text import WHITE_SPACE, quote_pattern
from tallyshelf.sources.binary import decode_pickle, decode_records, message_pack_items
from tallyshelf.sources.files import CONTENT, RECORD_OFFSET, with_content

RECORDS = "records"
ORIGIN_COLUMNS = ("file_id", "file_name", "record_no")
ALL_KEYS = MapType(StringType(), StringType())
NO_KEYS = StructType()
# Default delimiters for key-value text: between records, and between a key and its value.
RECORD_SEPARATOR = "====="
PAIR_SEPARATOR = "::"
_SENTINEL = "_seal"


class FileFormat(ABC):
    """Interface for splitting files into records and extracting values from each record."""

    @abstractmethod
    def split(
        self, files_df: DataFrame, record_type: DataType, untyped: Collection[str] = ()
    ) -> DataFrame:
        """Add a ``RECORDS`` array column of each file's records, or null if it is unreadable.

        ``record_type`` selects the keys to read: ``ALL_KEYS``, or a struct with one string field
        per requested key. Values of the ``untyped`` keys are encoded for ``as_sent``.
        """

    @abstractmethod
    def values(self, record: Column, keys: Sequence[str]) -> list[Column]:
        """Return the record's value for each requested key, or null if the key is missing."""

    @abstractmethod
    def pairs(self, record: Column) -> tuple[Column, Column]:
        """Return the key and value arrays of a record that was split with ``ALL_KEYS``."""

    def as_sent(self, value: Column) -> Column:
        """Return an untyped key's value in a form that tells ``conform`` whether it is a string."""
        return value


@dataclass(frozen=True)
class KeyValueText(FileFormat):
    """Text format with lines such as ``name::lamp`` and records delimited by a separator.

    The record separator may appear anywhere in a line. Each line is split at its first pair
    separator, and the key and value are trimmed. Other lines are skipped, as are segments with no
    pairs. A duplicate key keeps its last value. Escaping is not supported.
    """

    record_separator: str = RECORD_SEPARATOR
    pair_separator: str = PAIR_SEPARATOR

    def __post_init__(self):
        if not self.record_separator or not self.pair_separator:
            raise ValueError("Separators cannot be empty")
        if {"\r", "\n"} & set(self.pair_separator):
            raise ValueError("The pair separator cannot span lines")

    def split(
        self, files_df: DataFrame, record_type: DataType, untyped: Collection[str] = ()
    ) -> DataFrame:
        segments = F.split(
            _decode_utf8_content(files_df), quote_pattern(self.record_separator)
        )
        records = F.filter(
            segments, lambda segment: segment.contains(self.pair_separator)
        )
        return files_df.withColumn(RECORDS, records)

    def values(self, record: Column, keys: Sequence[str]) -> list[Column]:
        reversed_keys, reversed_values = map(F.reverse, self.pairs(record))
        return [
            F.get(reversed_values, F.array_position(reversed_keys, key).cast("int") - 1)
            for key in keys
        ]

    def pairs(self, record: Column) -> tuple[Column, Column]:
        separator = quote_pattern(self.pair_separator)
        line_start = r"(?:\A|[\r\n])"
        line_char = r"[^\r\n]"
        space = f"[{WHITE_SPACE}&&{line_char}]"
        non_space = f"[^{WHITE_SPACE}]"
        padding = f"(?:(?!{separator}){space})*+"
        # Fast path: most keys are a single word, matched atomically before the slower lazy match.
        key_name = rf"(?>[^\W{quote_pattern(self.pair_separator[0])}]*)(?:{line_char}*?{non_space})??"
        # Each pattern matches exactly once in every line that has a separator.
        key_pattern = (
            f"{line_start}{padding}({key_name}){padding}{separator}{line_char}*"
        )
        value_pattern = (
            f"{separator}{space}*+((?:{line_char}*{non_space})?){line_char}*"
        )
        return F.regexp_extract_all(record, F.lit(key_pattern)), F.regexp_extract_all(
            record, F.lit(value_pattern)
        )


class ListOfMaps(FileFormat):
    """Base class for formats whose files must contain exactly one complete list of maps.

    Every value is read as a string. For untyped keys, strings are prefixed with a colon and null
    becomes the string ``null``. This distinguishes the string "1" from the number 1, and an
    explicit null from a missing key.
    """

    def values(self, record: Column, keys: Sequence[str]) -> list[Column]:
        return [record[key] for key in keys]

    def pairs(self, record: Column) -> tuple[Column, Column]:
        return F.map_keys(record), F.map_values(record)

    def as_sent(self, value: Column) -> Column:
        is_text = value.startswith(":")
        text = F.when(is_text, F.substr(value, F.lit(2)))
        literal = (
            F.when(value == "true", "1")
            .when(value == "false", "0")
            .when(~is_text & (value != "null"), value)
        )
        return F.struct(text.alias("text"), literal.alias("literal"))


class JsonArray(ListOfMaps):
    """A single JSON array of objects, which may span multiple lines."""

    def split(
        self, files_df: DataFrame, record_type: DataType, untyped: Collection[str] = ()
    ) -> DataFrame:
        text = (
            _mark_json_values(_decode_utf8_content(files_df), untyped)
            if untyped
            else _decode_utf8_content(files_df)
        )
        # Spark accepts a single object as an array and ignores text after the first value. Wrapping
        # the content in an envelope makes both errors. A file cannot close the envelope early,
        # because its array must appear between two sentinels that contain the file's own hash.
        content_hash = F.hex(F.xxhash64(CONTENT))
        if isinstance(record_type, StructType):
            record_type = StructType(
                [*record_type, StructField(_SENTINEL, StringType())]
            )
        sentinel_json = F.concat(
            F.lit(f'[{{"{_SENTINEL}":"'), content_hash, F.lit('"}]')
        )
        comma = F.lit(",")
        parsed = F.from_json(
            F.concat(
                F.lit('{"lists":['),
                sentinel_json,
                comma,
                text,
                comma,
                sentinel_json,
                F.lit("]}"),
            ),
            StructType()
            .add("lists", ArrayType(ArrayType(record_type)))
            .add("corrupt", "string"),
            {"columnNameOfCorruptRecord": "corrupt", "allowSingleQuotes": "false"},
        )
        envelope = F.col("_envelope")
        records = F.get(envelope.lists, 1)
        has_start_sentinel, has_end_sentinel = (
            F.get(F.get(envelope.lists, index), 0)[_SENTINEL] == content_hash
            for index in (0, 2)
        )
        is_single_array = (
            has_start_sentinel & has_end_sentinel & envelope.corrupt.isNull()
        )
        is_readable = is_single_array & F.forall(
            records, lambda record: record.isNotNull()
        )
        return files_df.withColumn("_envelope", parsed).select(
            *files_df.columns, F.when(is_readable, records).alias(RECORDS)
        )


@dataclass(frozen=True)
class BinaryList(ListOfMaps):
    """A binary format with no Spark reader, decoded one file at a time by a Python function.

    The function may return an iterator instead of a list to avoid holding all records in memory.
    """

    decode: Callable[[bytes], object]

    def split(
        self, files_df: DataFrame, record_type: DataType, untyped: Collection[str] = ()
    ) -> DataFrame:
        return files_df.withColumn(
            RECORDS, decode_records(CONTENT, self.decode, record_type, untyped)
        )


KEY_VALUE_TEXT = KeyValueText()
JSON_ARRAY = JsonArray()
MESSAGE_PACK = BinaryList(message_pack_items)
PICKLE = BinaryList(decode_pickle)


def scan_records(
    files_df: DataFrame,
    file_format: FileFormat,
    keys: Sequence[str],
    untyped: Collection[str] = (),
    defaults: Mapping[str, float | bool] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse files into one row per record, with one column per key.

    An unreadable file produces one row with a null ``record_no``. Values are returned as strings.
    In typed formats, ``untyped`` keys are returned as structs with the ``text`` and ``literal``
    fields of a ``RawValue``. Keys in ``defaults`` are also untyped, and a default applies only if
    the key is missing from every record in the file. The ``keep`` columns of ``files_df`` are
    passed through to each record.
    """

    def get_file_default(key: str) -> Column:
        has_key = F.exists(
            RECORDS, lambda record: file_format.values(record, [key])[0].isNotNull()
        )
        return F.when(~has_key, F.lit(defaults[key]).cast("string"))

    default_columns = {
        key: f"_default_{index}" for index, key in enumerate(defaults or {})
    }
    untyped = {*untyped, *default_columns}
    record_type = StructType([StructField(key, StringType()) for key in keys])
    file_columns = {
        name: get_file_default(key) for key, name in default_columns.items()
    }
    file_columns |= {name: F.col(name) for name in keep}
    records_df = _explode_records(
        file_format.split(with_content(files_df), record_type, untyped), file_columns
    )
    columns = []
    for key, value in zip(keys, file_format.values(F.col("record"), keys)):
        filled_value = (
            F.coalesce(value, default_columns[key]) if key in default_columns else value
        )
        columns.append(
            (
                file_format.as_sent(filled_value) if key in untyped else filled_value
            ).alias(key)
        )
    return records_df.select(*ORIGIN_COLUMNS, *keep, *columns)


def scan_fields(files_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Parse readable files into one row per record, without requiring a schema.

    ``fields`` is an array of (``field``, ``value``) with the last value of each key, as a string.
    """

    def is_last_occurrence(pair: Column, index: Column) -> Column:
        return (
            F.array_position(F.reverse("field"), pair.field) == F.size("field") - index
        )

    pairs = F.arrays_zip("field", "value")
    has_duplicate_keys = F.size(F.array_distinct("field")) < F.size("field")
    fields = F.when(has_duplicate_keys, F.filter(pairs, is_last_occurrence)).otherwise(
        pairs
    )
    keys, values = file_format.pairs(F.col("record"))
    return (
        _explode_records(file_format.split(with_content(files_df), ALL_KEYS), {})
        .dropna(subset="record_no")
        .select(*ORIGIN_COLUMNS, keys.alias("field"), values.alias("value"))
        .select(*ORIGIN_COLUMNS, fields.alias("fields"))
    )


def scan_key_value_text(
    files_df: DataFrame,
    record_separator: str = RECORD_SEPARATOR,
    pair_separator: str = PAIR_SEPARATOR,
) -> DataFrame:
    """Parse text files of unknown schema into one (``field``, ``value``) row per record and key."""
    records_df = scan_fields(files_df, KeyValueText(record_separator, pair_separator))
    # Every record has fields. inline_outer avoids an inferred non-empty filter that parses twice.
    return records_df.select(*ORIGIN_COLUMNS, F.inline_outer("fields"))


def _explode_records(
    split_df: DataFrame, file_columns: Mapping[str, Column]
) -> DataFrame:
    """Explode files into one row per ``record``, with the origin columns and ``file_columns``.

    ``file_columns`` are evaluated before the explode, so they can reference the whole file.
    """
    passthrough_columns = ["file_id", "file_name", *file_columns]
    record_offset = (
        F.col(RECORD_OFFSET)
        if RECORD_OFFSET in split_df.columns
        else F.lit(0).cast("long")
    )
    return (
        split_df.withColumns(
            {**file_columns, "_unreadable": F.isnull(RECORDS), "_before": record_offset}
        )
        .select(
            *passthrough_columns,
            "_unreadable",
            "_before",
            F.posexplode_outer(RECORDS).alias("_at", "record"),
        )
        .filter(F.isnotnull("_at") | F.col("_unreadable"))
        .select(
            *passthrough_columns,
            "record",
            (F.col("_before") + F.col("_at") + 1).alias("record_no"),
        )
    )


def _mark_json_values(text: Column, keys: Collection[str]) -> Column:
    """Rewrite ``"key": "1"`` as ``"key":":1"`` and quote numbers and nulls for the given keys."""
    key_patterns = (
        "".join(rf"(?:{quote_pattern(char)}|\\u(?i:{ord(char):04x}))" for char in key)
        for key in sorted(keys)
    )
    whitespace = r"[ \t\r\n]*+"
    string_body = r'(?:[^"\\]++|\\.)*+'
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity"
    quoted_key = rf'"(?<!\\")({"|".join(key_patterns)})"{whitespace}'
    pair_pattern = (
        f'{quoted_key}(?:(:){whitespace}"({string_body})"|:{whitespace}({number}|null))'
    )
    return F.regexp_replace(text, pair_pattern, '"$1":"$2$3$4"')


def _decode_utf8_content(files_df: DataFrame) -> Column:
    """Decode file content as UTF-8. Invalid bytes produce null, marking the file as unreadable."""
    if dict(files_df.dtypes)[CONTENT] == "string":
        return F.col(CONTENT)
    return F.try_validate_utf8(F.col(CONTENT).cast("string"))
