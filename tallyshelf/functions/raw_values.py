"""Parse untyped values from source files as strings, numbers or boolean flags.

Any key in a source record may hold a string, number, boolean, null or nested value. ``RawValue``
distinguishes these, and a ``ValueParser`` converts them to a field's declared type.

Spark's variant type could also hold these values, but it corrupts non-ASCII text when the JVM's
default charset is not UTF-8, which is common for Java 17 in a container.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import finite_or_null, nan_to_null
from tallyshelf.functions.text import WHITE_SPACE

# Accepted numeric string formats. Spark's casts are more lenient, allowing "1d" and "0x1p3".
INTEGER_PATTERN = r"[+-]?[0-9]+"
FLOAT_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan)"


class RawValue(NamedTuple):
    """An untyped value stored as two string columns, at most one of which is non-null."""

    text: Column
    """The value, if it is a string."""
    literal: Column
    """Any other value as a literal, such as ``3.7`` or ``[]``. Booleans are ``1`` and ``0``."""

    @property
    def number(self) -> Column:
        return self.literal.try_cast("double")


class ValueParser(NamedTuple):
    read: Callable[[RawValue], Column]
    """Returns the typed value, or null if it is missing or cannot be parsed."""
    checked: bool = False
    """Whether a present but unparseable value invalidates the record."""
    required: bool = False
    """Whether a missing or null value invalidates the record."""


def _parse_integer(raw: RawValue) -> Column:
    """Parse an integer. The number 3.7 is truncated to 3, but the string "3.7" is malformed."""
    digits = _extract_full_match(F.coalesce(*raw), INTEGER_PATTERN)
    number = raw.number
    return F.coalesce(
        digits.try_cast("long"), F.when(F.abs(number) < 2.0**63, number.cast("long"))
    )


def _parse_float(raw: RawValue) -> Column:
    return F.coalesce(
        raw.number, _extract_full_match(raw.text, FLOAT_PATTERN).cast("double")
    )


def _operand(raw: RawValue) -> Column:
    """Parse a float operand, treating NaN and infinite numeric literals as malformed."""
    parsed_text = nan_to_null(
        _extract_full_match(raw.text, FLOAT_PATTERN).cast("double")
    )
    return F.coalesce(finite_or_null(raw.number), parsed_text)


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return the trimmed ``text`` if it fully matches ``pattern``, otherwise null."""
    anchored_pattern = F.lit(rf"\A{WHITE_SPACE}*+({pattern}){WHITE_SPACE}*+\z")
    return F.get(F.regexp_extract_all(text, anchored_pattern), 0)


TEXT = ValueParser(lambda raw: raw.text)
INTEGER = ValueParser(_parse_integer, checked=True, required=True)
FLOAT = ValueParser(_parse_float, checked=True)
OPERAND = ValueParser(_operand, checked=True, required=True)
# Flags use null-safe equality, so they are never null: "true", "yes" and missing values are false.
TEXT_FLAG = ValueParser(lambda raw: raw.text.eqNullSafe("True"))
NUMBER_FLAG = ValueParser(lambda raw: raw.number.eqNullSafe(1))


def nullable_flag(flag_parser: ValueParser) -> ValueParser:
    """Wrap a flag parser to return null instead of false for missing or null values."""
    return ValueParser(
        lambda raw: F.when(F.isnotnull(F.coalesce(*raw)), flag_parser.read(raw))
    )
